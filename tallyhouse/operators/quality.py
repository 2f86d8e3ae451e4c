"""Data-quality checks on deliveries, staging and the star schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import Feed
from tallyhouse.functions.columns import quoted
from tallyhouse.functions.dates import month_floor, parse_date
from tallyhouse.functions.keys import UNKNOWN_KEY, product_number
from tallyhouse.functions.numbers import (
    AMBIGUOUS_NUMBER_PATTERN,
    cell_text,
    parse_locale_number,
)
from tallyhouse.functions.sums import (
    decimal_sum,
    decimal_sum_value,
    merge_decimal_sums,
    total,
)
from tallyhouse.operators.cleanse import (
    RECEIVED_AT,
    content_columns,
    position_columns,
    normalize_feed,
    sort_key,
    union_all,
)
from tallyhouse.operators.joins import counted_hot_keys, join_lookup
from tallyhouse.operators.quantiles import exact_quantiles, stack_columns
from tallyhouse.runtime import local_frame, materialize

# Star schema foreign keys as (fact table, key column, dimension table). Both tables use the same column name.
FOREIGN_KEYS = (
    ("fact_sales", "date_id", "dim_date"),
    ("fact_sales", "product_key", "dim_product"),
    ("fact_sales", "customer_key", "dim_customer"),
    ("fact_sales", "store_key", "dim_store"),
    ("fact_sales", "employee_key", "dim_employee"),
    ("fact_inventory_snapshot", "date_id", "dim_date"),
    ("fact_inventory_snapshot", "product_key", "dim_product"),
)

# Feed name -> (input measures, SQL expression for the expected control measure).
_AMOUNT_RULES = {
    "sales": (
        ("quantity", "unit_price", "discount_percent"),
        "quantity * unit_price * (1 - discount_percent / 100)",
    ),
    "inventory": (("stock_qty", "unit_cost"), "stock_qty * unit_cost"),
}
_AMOUNT_TOLERANCE = 0.010001


def _count_where(condition: Column | bool, count_column: str) -> Column:
    """Count matching rows in pre-aggregated data by summing ``count_column`` where ``condition`` holds."""
    return F.coalesce(F.sum(F.when(F.lit(condition), F.col(count_column))), F.lit(0))


def profile_numeric_strings(extracts: Iterable[tuple[Feed, DataFrame]]) -> DataFrame:
    """Return each distinct string in the raw measure columns with its frequency and parsed value."""
    strings = union_all(
        raw.select(
            F.explode(F.array(*[f"{measure}.text" for measure in feed.measures])).alias(
                "cell_text"
            )
        )
        for feed, raw in extracts
    )
    string_counts = (
        strings.dropna().groupBy("cell_text").agg(F.count("*").alias("cells"))
    )
    return string_counts.withColumn("parsed", parse_locale_number("cell_text"))


def find_unparseable_cells(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw date and measure cells that fail to parse. Blank cells count as missing and are excluded."""

    def build_cell_struct(column: str, text: Column, reason: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            text.alias("cell_text"),
            F.lit(reason).alias("reason"),
        )

    cells = [build_cell_struct(feed.date_column, F.col(feed.date_column), "bad_date")]
    cells += [
        build_cell_struct(measure, cell_text(measure), "bad_number")
        for measure in feed.measures
    ]
    is_unparseable = F.when(
        F.col("reason") == "bad_date", parse_date("cell_text").isNull()
    ).otherwise(parse_locale_number("cell_text", feed.decimal_mark).isNull())
    unpivoted = raw.select(
        F.lit(feed.name).alias("feed"),
        *position_columns(raw),
        F.inline(F.array(*cells)),
    )
    return unpivoted.filter((F.trim("cell_text") != "") & is_unparseable)


def count_delivery_errors(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count total rows, rows failing each check and rows failing any check, per arrival timestamp.

    The checks flag a missing record id, a missing date, an unparseable measure, and an amount that differs by more
    than a cent from the value computed from the row's other measures.
    """
    has_text = F.array(*[F.trim(cell_text(measure)) != "" for measure in feed.measures])
    df = normalize_feed(raw.withColumn("_has_text", has_text), feed)
    inputs, expected = _AMOUNT_RULES.get(feed.name, ((), feed.control_measure))
    is_finite = reduce(
        and_, [F.abs(name) < float("inf") for name in (*inputs, feed.control_measure)]
    )
    error_conditions = {
        "unkeyed": F.isnull(feed.record_id),
        "undated": F.isnull(feed.date_column),
        "unreadable": reduce(
            or_,
            [
                F.col("_has_text")[i] & F.isnull(name)
                for i, name in enumerate(feed.measures)
            ],
        ),
        "inconsistent": is_finite
        & (F.abs(F.col(feed.control_measure) - F.expr(expected)) > _AMOUNT_TOLERANCE),
    }
    error_conditions["faulty"] = reduce(or_, error_conditions.values())
    counts = [
        F.count_if(condition).alias(f"{name}_rows")
        for name, condition in error_conditions.items()
    ]
    return df.groupBy(F.lit(feed.name).alias("feed"), RECEIVED_AT).agg(
        F.count("*").alias("row_count"), *counts
    )


def audit_ambiguous_numbers(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count ambiguous strings like '2,375' per measure, and sum them parsed both as thousands and as decimals."""

    def audit_measure(measure: str) -> Column:
        text = F.col(measure)
        digits = F.when(
            text.rlike(AMBIGUOUS_NUMBER_PATTERN), F.translate(text, ".,", "")
        )
        as_thousands = total(digits.cast("double"))
        return F.struct(
            F.lit(measure).alias("column_name"),
            F.count(text).alias("text_cells"),
            F.count(digits).alias("ambiguous_cells"),
            F.count_if(digits.rlike(r"\A[+-]?0")).alias("leading_zero_cells"),
            as_thousands.alias("total_as_thousands"),
            (as_thousands / 1000).alias("total_as_decimals"),
        )

    strings = raw.select(
        *[
            F.replace(cell_text(measure), F.lit(" ")).alias(measure)
            for measure in feed.measures
        ]
    )
    audits = strings.agg(F.array(*map(audit_measure, feed.measures)).alias("audits"))
    return audits.select(F.lit(feed.name).alias("feed"), F.inline("audits"))


def reconcile_deliveries(delivered: DataFrame, feed: Feed) -> DataFrame:
    """Report counts and amounts of staged rows, dropped duplicates and undated staged rows per arrival month.

    Duplicates are computed as delivered minus staged. Subtracting row counts per amount keeps the
    difference exact, and only the deduplication step shuffles full rows.
    """
    month = month_floor(RECEIVED_AT)
    amount = F.col(feed.control_measure).alias("amount")
    received = delivered.select(
        month.alias("received_month"), amount, F.lit(False).alias("is_staged")
    )
    staged = (
        delivered.groupBy(*content_columns(delivered))
        .agg(
            F.min_by(month, sort_key(position_columns(delivered))).alias(
                "received_month"
            )
        )
        .select(
            "received_month",
            amount,
            F.lit(True).alias("is_staged"),
            F.isnull(feed.date_column).alias("undated"),
        )
    )
    counts_by_amount = (
        union_all([received, staged])
        .groupBy("received_month", "amount")
        .agg(
            F.count_if(~F.col("is_staged")).alias("raw"),
            F.count_if("is_staged").alias("staged"),
            F.count_if("undated").alias("undated"),
        )
        .withColumn("repeat", F.col("raw") - F.col("staged"))
    )
    statuses = ("staged", "repeat", "undated")
    return counts_by_amount.groupBy(
        F.lit(feed.name).alias("feed"), "received_month"
    ).agg(
        *[F.sum(name).alias(f"{name}_rows") for name in ("raw", *statuses)],
        *[
            total(F.when(F.col(name) > 0, F.col(name) * F.col("amount"))).alias(
                f"{name}_total"
            )
            for name in statuses
        ],
    )


def column_totals(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return the row count, non-null count and sum (measures only) for each mapped column of a staging table."""
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(column).alias("filled_rows"),
            (
                total(column) if column in feed.measures else F.lit(None).cast("double")
            ).alias("total"),
        )
        for column in feed.columns
    ]
    return staged.agg(F.array(*column_stats).alias("lines")).select(
        F.lit(feed.name).alias("feed"), F.inline("lines")
    )


def id_conflicts(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return duplicate record ids with their row count, distinct version count and differing columns.

    Duplicate ids are rare, so they are detected from the id column alone and only their rows are compared.
    """
    content_cols = content_columns(staged)
    rows_with_id = staged.filter(F.isnotnull(feed.record_id))
    duplicate_ids = materialize(
        rows_with_id.groupBy(feed.record_id).count().filter("count > 1")
    )
    get_hot_ids = partial(counted_hot_keys, duplicate_ids, feed.record_id, "count")
    duplicate_rows = join_lookup(
        rows_with_id,
        duplicate_ids.drop("count"),
        feed.record_id,
        "left_semi",
        get_hot_ids,
    )
    versions = duplicate_rows.groupBy(*content_cols).agg(F.count("*").alias("_copies"))

    def get_name_if_differing(name: str) -> Column:
        column = F.col(quoted(name))
        is_partly_null = F.count(column).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(column) != F.max(column)), name)

    compared_cols = [
        name
        for name in staged.columns
        if quoted(name) in content_cols and name != feed.record_id
    ]
    return versions.groupBy(
        F.lit(feed.name).alias("feed"), F.col(feed.record_id).alias("record_id")
    ).agg(
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.array_compact(F.array(*map(get_name_if_differing, compared_cols))).alias(
            "differing_columns"
        ),
    )


def key_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check referential integrity, counting fact rows with a null, unknown, orphan or fan-out key per foreign key.

    An orphan key matches no dimension row; a fan-out key matches several. Each fact table is read once and
    compared with its dimensions through per-key counts, which avoids skew. A fact table may be pre-aggregated,
    in which case each row represents ``uses`` rows and applies only to the column named in ``counted_key``.
    """
    key = F.col("key")
    dimension_rows = F.col("n")
    fk_spec = F.lit(list(map(list, FOREIGN_KEYS)))[F.col("link")]

    def unpivot_keys(table: str, role: str) -> DataFrame:
        keys = [
            F.struct(
                F.lit(index).alias("link"), F.col(column).cast("long").alias("key")
            )
            for index, (fact, column, dimension) in enumerate(FOREIGN_KEYS)
            if table in (fact, dimension)
        ]
        if "counted_key" not in tables[table].columns:
            return tables[table].select(F.inline(F.array(*keys)), F.lit(1).alias(role))
        unpivoted = tables[table].select(
            F.inline(F.array(*keys)), F.col("uses").alias(role), "counted_key"
        )
        return unpivoted.filter(F.col("counted_key") == fk_spec[1]).drop("counted_key")

    roles = {fact: "use" for fact, _, _ in FOREIGN_KEYS} | {
        dimension: "member" for _, _, dimension in FOREIGN_KEYS
    }
    key_dfs = [unpivot_keys(table, role) for table, role in roles.items()]
    # Add a placeholder row per foreign key so it is reported even if both tables are empty.
    key_dfs.append(
        local_frame(
            key_dfs[0].sparkSession,
            [(i,) for i in range(len(FOREIGN_KEYS))],
            "link int",
        )
    )

    fact_rows = F.zeroifnull(F.sum("use")).alias("uses")
    counts_by_key = (
        union_all(key_dfs)
        .groupBy("link", "key")
        .agg(fact_rows, F.count("member").alias("n"))
    )
    return (
        counts_by_key.groupBy("link")
        .agg(
            F.sum("uses").alias("fact_rows"),
            _count_where(key.isNull(), "uses").alias("null_rows"),
            _count_where(key == UNKNOWN_KEY, "uses").alias("unknown_rows"),
            _count_where(key.isNotNull() & (dimension_rows == 0), "uses").alias(
                "orphan_rows"
            ),
            _count_where(dimension_rows > 1, "uses").alias("fanout_rows"),
        )
        .select(fk_spec[0].alias("fact_table"), fk_spec[1].alias("key_column"), "*")
        .withColumn("passed", F.expr("null_rows + orphan_rows + fanout_rows = 0"))
        .drop("link")
    )


def product_coverage(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return a one-row summary of how well inventory codes cover sold product ids, by product count and revenue."""
    product_rows = union_all(
        [
            sales.filter("product_id IS NOT NULL").select(
                "product_id", "sales_amount", F.lit(True).alias("sold")
            ),
            inventory.select(
                product_number("product_code").alias("product_id"),
                F.lit(False).alias("sold"),
            ),
        ]
    )
    products = product_rows.groupBy("product_id").agg(
        F.bool_or("sold").alias("sold"),
        F.count_if(~F.col("sold")).alias("snapshots"),
        decimal_sum("sales_amount").alias("amount"),
    )
    is_sold = F.col("sold")
    in_inventory = F.expr("product_id IS NOT NULL AND snapshots > 0")
    covered_revenue = decimal_sum_value(
        merge_decimal_sums(F.when(in_inventory, F.col("amount")))
    )
    return products.agg(
        F.count_if(is_sold).alias("sold_products"),
        F.count_if(is_sold & in_inventory).alias("covered_products"),
        F.count_if(~is_sold & in_inventory).alias("unsold_products"),
        F.try_divide(F.count_if(is_sold & in_inventory), F.count_if(is_sold)).alias(
            "coverage_ratio"
        ),
        F.try_divide(
            covered_revenue, decimal_sum_value(merge_decimal_sums("amount"))
        ).alias("covered_revenue_ratio"),
        _count_where(F.isnull("product_id"), "snapshots").alias("unnumbered_snapshots"),
    )


def measure_profile(staged: Iterable[tuple[Feed, DataFrame]]) -> DataFrame:
    """Profile the completeness, range, exact median, mean and standard deviation of each measure.

    Each table is read once and aggregated to value counts, from which all statistics are computed.
    """
    labels, value_dfs = [], []
    for feed, df in staged:
        value_dfs.append(
            stack_columns(df, feed.measures).withColumn(
                "position", F.col("position") + len(labels)
            )
        )
        labels += [
            (position, feed.name, measure)
            for position, measure in enumerate(feed.measures, len(labels))
        ]
    counts = materialize(
        union_all(value_dfs)
        .groupBy("position", "value")
        .agg(F.count("*").alias("weight"))
    )
    medians = exact_quantiles(counts, ["position"], [50]).select(
        "position", F.col("value").alias("median")
    )

    def weighted_mean(term: Column) -> Column:
        return F.try_divide(
            F.sum(term * F.col("weight")), _count_where(F.isnotnull("value"), "weight")
        )

    value = F.col("value")
    deviation = F.col("value") - F.col("median")
    count_stats = {
        "row_count": F.sum("weight"),
        "null_rows": _count_where(value.isNull(), "weight"),
        "negative_rows": _count_where(value < 0, "weight"),
        "distinct_values": F.count(value),
    }
    summary_stats = {
        "min_value": F.min(value),
        "median_value": F.max("median"),
        "max_value": F.max(value),
        "mean_value": weighted_mean(value),
        "std_value": F.sqrt(
            weighted_mean(deviation * deviation) - weighted_mean(deviation) ** 2
        ),
    }
    # Both broadcast tables are small: one row per measure.
    profile = (
        counts.join(F.broadcast(medians), "position", "left")
        .groupBy("position")
        .agg(
            *[
                statistic.alias(name)
                for name, statistic in (count_stats | summary_stats).items()
            ]
        )
    )
    labels_df = local_frame(
        counts.sparkSession, labels, "position int, feed string, column_name string"
    )
    return (
        labels_df.join(F.broadcast(profile), "position", "left")
        .fillna(0, list(count_stats))
        .drop("position")
    )
