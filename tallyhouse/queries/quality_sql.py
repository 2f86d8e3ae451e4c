"""DuckDB SQL equivalents of :mod:`tallyhouse.queries.quality`."""

from tallyhouse.feeds import Feed
from tallyhouse.operators.quality import FOREIGN_KEYS
from tallyhouse.queries import common_sql as sql
from tallyhouse.queries.star_sql import STAR

_UNPARSEABLE_NUMBERS = sql.union_per_measure(
    lambda feed, measure: f"""
        SELECT '{feed.name}' AS feed, row_no, '{measure}' AS column_name, {measure}.text AS cell_text,
               'bad_number' AS reason
        FROM raw_{feed.name}
        WHERE {sql.nan_to_null(f"{measure}.num")} IS NULL AND {sql.number(f"{measure}.text")} IS NULL"""
)
_UNPARSEABLE_DATES = sql.union_per_feed(lambda feed: f"""
        SELECT '{feed.name}', row_no, '{feed.date_column}', {feed.date_column}, 'bad_date'
        FROM raw_{feed.name} WHERE {sql.timestamp(feed.date_column)} IS NULL""")
INGEST_QUARANTINE = f"SELECT * FROM ({_UNPARSEABLE_NUMBERS} UNION ALL {_UNPARSEABLE_DATES}) WHERE trim(cell_text, ' ') <> ''"

AMBIGUOUS_NUMBER_AUDIT = sql.union_per_measure(
    lambda feed, measure: rf"""
        SELECT '{feed.name}' AS feed, '{measure}' AS column_name, count(*) AS text_cells, count(t) AS ambiguous_cells,
               count(*) FILTER (ltrim(t, '+-') LIKE '0%') AS leading_zero_cells,
               coalesce(sum(regexp_replace(t, '[.,]', '')::DOUBLE), 0) AS total_as_thousands,
               coalesce(sum(replace(t, ',', '.')::DOUBLE), 0) AS total_as_decimals
        FROM (SELECT nullif(regexp_extract(replace({measure}.text, ' ', ''), '^[+-]?\d\d?\d?[.,]\d\d\d$'), '') AS t
              FROM raw_{feed.name} WHERE {sql.nan_to_null(f"{measure}.num")} IS NULL AND {measure}.text IS NOT NULL)"""
)

INGEST_RECONCILIATION = sql.union_per_feed(lambda feed: f"""
        SELECT '{feed.name}' AS feed, {sql.month("received_at")} AS received_month, count(*) AS raw_rows,
               count(*) FILTER (kept) AS staged_rows, count(*) FILTER (NOT kept) AS repeat_rows,
               count(*) FILTER (kept AND undated) AS undated_rows,
               coalesce(sum(amount) FILTER (kept), 0) AS staged_total,
               coalesce(sum(amount) FILTER (NOT kept), 0) AS repeat_total,
               coalesce(sum(amount) FILTER (kept AND undated), 0) AS undated_total
        FROM (SELECT received_at, {feed.control_measure} AS amount, {feed.date_column} IS NULL AS undated,
                     row_no = min(row_no) OVER (PARTITION BY {sql.content(feed)}) AS kept
              FROM {sql.delivered(feed)})
        GROUP BY 1, 2""")


def _id_conflicts(feed: Feed) -> str:
    columns = sql.content(feed)
    conflict_exprs = ", ".join(
        f"if(count(DISTINCT [s.{name}]) > 1, '{name}', NULL)"
        for name in columns.split(", ")
    )
    return f"""
        SELECT '{feed.name}' AS feed, s.{feed.record_id} AS record_id, count(*) AS row_count,
               count(DISTINCT ({columns})) AS versions,
               list_filter([{conflict_exprs}], lambda name: name IS NOT NULL) AS differing_columns
        FROM {sql.staged(feed)} s WHERE s.{feed.record_id} IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""


RECORD_ID_CONFLICTS = sql.union_per_feed(_id_conflicts)

STAR_KEY_INTEGRITY = sql.union(
    f"""SELECT '{fact}' AS fact_table, '{key}' AS key_column, count(*) AS fact_rows,
               count(*) FILTER ({key} IS NULL) AS null_rows, count(*) FILTER ({key} = 0) AS unknown_rows,
               count({key}) FILTER (members IS NULL) AS orphan_rows, count(*) FILTER (members > 1) AS fanout_rows,
               null_rows + orphan_rows + fanout_rows = 0 AS passed
        FROM ({STAR[fact]})
        LEFT JOIN (SELECT {key}, count(*) AS members FROM ({STAR[dimension]}) GROUP BY 1) USING ({key})"""
    for fact, key, dimension in FOREIGN_KEYS
)

PRODUCT_COVERAGE = f"""
    WITH sold AS (SELECT product_id, sum(sales_amount::DECIMAL(38, 9)) AS revenue FROM {sql.STAGED_SALES}
                  WHERE product_id IS NOT NULL GROUP BY 1),
         counted AS (SELECT {sql.PRODUCT_NUMBER} AS number FROM staged_inventory)
    SELECT count(product_id) AS sold_products, count(*) FILTER (product_id = number) AS covered_products,
           count(number) FILTER (product_id IS NULL) AS unsold_products,
           covered_products / nullif(sold_products, 0) AS coverage_ratio,
           coalesce(sum(revenue) FILTER (product_id = number), 0)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE
               AS covered_revenue_ratio,
           (SELECT count(*) FROM counted WHERE number IS NULL) AS unnumbered_snapshots
    FROM sold FULL JOIN (SELECT DISTINCT number FROM counted) ON product_id = number
"""

STAGING_PROFILE = sql.union_per_measure(lambda feed, measure: f"""
        SELECT '{feed.name}' AS feed, '{measure}' AS column_name, count(*) AS row_count,
               count(*) - count(x) AS null_rows, count(*) FILTER (x < 0) AS negative_rows,
               count(DISTINCT x) AS distinct_values, min(x) AS min_value, median(x) AS median_value,
               max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_value
        FROM (SELECT {measure} AS x FROM {sql.staged(feed)})""")

_AMOUNT_ERRORS = {
    "sales": "sales_amount - quantity * unit_price * (1 - discount_percent / 100)",
    "inventory": "total_value - stock_qty * unit_cost",
    "hr": "0::DOUBLE",
}
DELIVERY_QUALITY_GATE = f"WITH lost AS MATERIALIZED ({INGEST_QUARANTINE}) " + sql.union_per_feed(
    lambda feed: f"""
        SELECT '{feed.name}' AS feed, received_at, count(*) AS row_count, count(*) FILTER (unkeyed) AS unkeyed_rows,
               count(*) FILTER (undated) AS undated_rows, count(*) FILTER (unreadable) AS unreadable_rows,
               count(*) FILTER (inconsistent) AS inconsistent_rows,
               count(*) FILTER (unkeyed OR undated OR unreadable OR inconsistent) AS faulty_rows,
               20 * faulty_rows > row_count AS held
        FROM (SELECT received_at, {feed.record_id} IS NULL AS unkeyed, {feed.date_column} IS NULL AS undated,
                     row_no IN (SELECT row_no FROM lost WHERE feed = '{feed.name}' AND reason = 'bad_number')
                         AS unreadable,
                     {_AMOUNT_ERRORS[feed.name]} AS error, isfinite(error) AND abs(error) > 0.010001 AS inconsistent
              FROM {sql.delivered(feed)})
        GROUP BY received_at"""
)


def _finite_cells(feed: Feed, relation: str, month_expr: str) -> str:
    values = ", ".join(
        f"if(isfinite({measure}), {measure}, NULL)" for measure in feed.measures
    )
    return f"""SELECT '{feed.name}' AS feed, unnest({feed.measures}) AS column_name, {month_expr} AS received_month,
                      unnest([{values}]) AS x FROM {relation}"""


MEASURE_DRIFT = f"""
    WITH history AS ({sql.union_per_feed(lambda feed: _finite_cells(feed, sql.staged(feed), "NULL"))}),
    new AS MATERIALIZED (
        {sql.union_per_feed(lambda feed: _finite_cells(feed, sql.delivered(feed), sql.month("received_at")))}),
    months AS (SELECT DISTINCT feed, received_month FROM new),
    sides AS (SELECT *, true AS is_new FROM new
              UNION ALL SELECT feed, column_name, months.received_month, x, false
              FROM history JOIN months USING (feed)),
    gaps AS (
        SELECT *, count(x) FILTER (is_new) OVER so_far / nullif(count(x) FILTER (is_new) OVER whole, 0)
                  - count(x) FILTER (NOT is_new) OVER so_far / nullif(count(x) FILTER (NOT is_new) OVER whole, 0) AS gap
        FROM sides WINDOW whole AS (PARTITION BY feed, column_name, received_month), so_far AS (whole ORDER BY x))
    SELECT feed, column_name, received_month, count(x) FILTER (is_new) AS new_values,
           count(x) FILTER (NOT is_new) AS history_values,
           avg((x IS NULL)::INT) FILTER (is_new) - avg((x IS NULL)::INT) FILTER (NOT is_new) AS missing_shift,
           max(abs(gap)) AS distance
    FROM gaps GROUP BY ALL
"""
