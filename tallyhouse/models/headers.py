"""Suggest staging column mappings for misspelt or renamed sheet headers.

Three signals are combined:

* the header is similar to one of the column's names;
* its value distribution matches the column's in workbooks where that column is mapped;
* the column is missing from the workbooks that contain the header.

When senders use entirely different names, :func:`map_headers_by_history` matches against staged history instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, Feed, ColumnRole
from tallyhouse.operators.cleanse import union_all
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.runtime import settle
from tallyhouse.sources.workbooks import (
    get_cells_with_headers,
    audit_headers,
    parse_cell,
)

MIN_CONFIDENCE = 0.4
"""Minimum confidence for suggesting a column. Either name or value similarity alone can reach it."""

MIN_FIT = 0.4
"""Minimum fit score for matching a header's values to a staged column."""

_UNSEEN_SHARE = 1e-5


def _name_similarity(header: Column, names: Column) -> Column:
    """Return the highest normalized Levenshtein similarity to any of ``names``, ignoring case and punctuation."""

    def normalize(text: Column) -> Column:
        return F.regexp_replace(
            F.translate(text, ascii_uppercase, ascii_lowercase), r"[^\p{L}\p{N}]", ""
        )

    def similarity(name: Column) -> Column:
        left, right = normalize(header), normalize(name)
        return 1 - F.levenshtein(left, right) / F.greatest(
            F.length(left), F.length(right), F.lit(1)
        )

    return F.array_max(F.transform(names, similarity))


def _value_class(cell: Column) -> Column:
    """Assign one of a few hundred classes: date, code, text, or a number binned by sign, magnitude and integrality."""
    number = F.col("number")
    magnitude = F.least(F.floor(F.log2(F.abs(number) + 1)), F.lit(64))
    return (
        F.when(parse_cell(cell, ColumnRole.DATE).isNotNull(), "date")
        .when(
            number.isNotNull(),
            F.format_string(
                "number %s %s %s", number < 0, magnitude, number == F.rint(number)
            ),
        )
        .when(cell["text"].rlike(r"\d\z"), "code")
        .otherwise("text")
    )


def _value_similarity(sheets: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Compute the overlap (0 to 1) of value class distributions for each feed, unmapped header and column."""
    cells = union_all(get_cells_with_headers(sheets, feed) for feed in feeds).filter(
        "cell.kind != 'error'"
    )
    group_keys = ["feed", "header", "column_name"]
    distributions = settle(
        cells.withColumn("number", parse_cell(F.col("cell"), ColumnRole.MEASURE))
        .withColumn("header", F.when(F.isnull("column_name"), F.col("header")))
        .groupBy(*group_keys, _value_class(F.col("cell")).alias("class"))
        .count()
        .withColumn(
            "share",
            F.col("count") / F.sum("count").over(Window.partitionBy(*group_keys)),
        )
    )
    # Small enough to broadcast: at most one row per mapped column and class.
    expected = distributions.filter("column_name IS NOT NULL").selectExpr(
        "feed", "column_name", "class", "share AS expected"
    )
    return (
        distributions.filter("column_name IS NULL")
        .drop("column_name")
        .join(F.broadcast(expected), ["feed", "class"])
        .groupBy(*group_keys)
        .agg(
            F.least(F.sum(F.least("share", "expected")), F.lit(1.0)).alias(
                "value_similarity"
            )
        )
    )


def suggest_header_mappings(
    sheets: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the best matching column and its scores for each feed and unmapped header in the stored ``sheets``.

    ``confidence`` is the mean of name and value similarity, times the fraction of the header's workbooks that
    lack the column. ``suggested_column`` is null for a header that appears to be an extra field, such as a comment.
    """
    header_occurrences = audit_headers(sheets, feeds).select(
        "feed",
        F.explode(F.array_distinct("unmapped_headers")).alias("header"),
        "missing_columns",
    )
    # The null candidate occurs once per workbook, and is the fallback when no column is missing.
    candidates = (
        header_occurrences.withColumn(
            "column_name",
            F.explode(F.array_append("missing_columns", F.lit(None).cast("string"))),
        )
        .groupBy("feed", "header", "column_name")
        .count()
        .withColumn(
            "workbooks", F.max("count").over(Window.partitionBy("feed", "header"))
        )
    )
    column_aliases = F.create_map(
        *[
            F.lit(item)
            for feed in feeds
            for column in feed.columns
            for item in (column, feed.spellings(column))
        ]
    )
    scored = (
        candidates.join(
            _value_similarity(sheets, feeds), ["feed", "header", "column_name"], "left"
        )
        .withColumn(
            "name_similarity",
            _name_similarity(F.col("header"), column_aliases[F.col("column_name")]),
        )
        .withColumn("absent_share", F.expr("nvl2(column_name, count / workbooks, 0)"))
        .fillna(0.0, ["name_similarity", "value_similarity"])
        .withColumn(
            "confidence",
            F.expr("absent_share * (name_similarity + value_similarity) / 2"),
        )
    )
    best_matches = top_n_per_group(
        scored,
        ["feed", "header"],
        [F.desc("confidence"), F.asc("column_name")],
        1,
        "choice",
    )
    return best_matches.select(
        "feed",
        "header",
        "workbooks",
        F.when(F.col("confidence") >= MIN_CONFIDENCE, F.col("column_name")).alias(
            "suggested_column"
        ),
        F.col("column_name").alias("closest_column"),
        "confidence",
        "name_similarity",
        "value_similarity",
        "absent_share",
    )


def _fine_value_class(timestamp: Column, number: Column, text: Column) -> Column:
    """Like :func:`_value_class`, but bin dates by year, and numbers by 1/3 log2 steps and decimal places (0, 1, 2+)."""
    magnitude = F.least(F.floor(3 * F.log2(F.abs(number) + 1)), F.lit(192))
    decimals = (
        F.when(number == F.rint(number), 0)
        .when(number == F.rint(number * 10) / 10, 1)
        .otherwise(2)
    )
    return (
        F.when(timestamp.isNotNull(), F.format_string("date %d", F.year(timestamp)))
        .when(number.isNotNull(), F.concat_ws(" ", number < 0, magnitude, decimals))
        .when(text.rlike(r"\d\z"), "code")
        .when(text.isNotNull(), "text")
    )


def _class_distribution(cells: DataFrame, *group_keys: str) -> DataFrame:
    counts = cells.dropna(subset="class").groupBy(*group_keys, "class").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy(*group_keys))
    return counts.select(*group_keys, "class", share.alias("share"))


def _history_classes(staged: DataFrame, feed: Feed) -> DataFrame:
    def classify(column: str, role: ColumnRole) -> Column:
        def cast_if_role(data_type: str, *roles: ColumnRole) -> Column:
            return (F.col(column) if role in roles else F.lit(None)).cast(data_type)

        values = (
            cast_if_role("date", ColumnRole.DATE),
            cast_if_role("double", ColumnRole.ID, ColumnRole.MEASURE),
            cast_if_role("string", ColumnRole.CODE),
        )
        return _fine_value_class(*values).alias(column)

    classes = staged.select(
        F.lit(feed.name).alias("feed"),
        *[classify(*pair) for pair in feed.roles.items()],
    )
    return classes.unpivot("feed", feed.columns, "column_name", "class")


def map_headers_by_history(
    sheets: DataFrame,
    staged: Mapping[str, DataFrame],
    feeds: Sequence[Feed] = FEEDS,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Match each feed's populated headers in the stored ``sheets`` to the staged column with the most similar values.

    The closest column is the one whose distribution maximizes the likelihood of the cells. ``fit`` is that likelihood
    relative to the column's own values, capped at 1, and works on small samples. Headers already in the feed's mapping
    keep their column. For other headers, ``suggested_column`` is null if the closest column's fit is below ``min_fit``.
    """
    cell = F.col("cell")
    group_keys = ["feed", "header", "mapped_column"]
    cells = union_all(get_cells_with_headers(sheets, feed) for feed in feeds).filter(
        "cell.kind != 'error'"
    )
    cells = cells.withColumnRenamed("column_name", "mapped_column").withColumn(
        "number", parse_cell(cell, ColumnRole.MEASURE)
    )
    value_class = _fine_value_class(
        parse_cell(cell, ColumnRole.DATE), F.col("number"), cell["text"]
    )
    classified = cells.withColumn(
        "class", F.when(cell["kind"] == "boolean", "boolean").otherwise(value_class)
    )

    # The expected distribution is small enough to broadcast: at most one row per mapped column and class.
    history = union_all(_history_classes(staged[feed.name], feed) for feed in feeds)
    expected = _class_distribution(history, "feed", "column_name").withColumnRenamed(
        "share", "expected"
    )
    feed_columns = F.create_map(
        *[F.lit(item) for feed in feeds for item in (feed.name, feed.columns)]
    )[F.col("feed")]
    entropy = -F.sum(F.col("expected") * F.log("expected")).over(
        Window.partitionBy("feed", "column_name")
    )
    cross_entropy = -F.sum(
        F.col("share") * F.log(F.greatest("expected", F.lit(_UNSEEN_SHARE)))
    )
    fit = F.least(F.zeroifnull(F.exp(F.max("entropy") - cross_entropy)), F.lit(1.0))
    scored = (
        _class_distribution(classified, *group_keys)
        .withColumn("column_name", F.explode(feed_columns))
        .filter("mapped_column IS NULL OR mapped_column = column_name")
        .join(
            F.broadcast(expected.withColumn("entropy", entropy)),
            ["feed", "column_name", "class"],
            "left",
        )
        .groupBy(*group_keys, "column_name")
        .agg(cross_entropy.alias("surprise"), fit.alias("fit"))
    )
    best_matches = top_n_per_group(
        scored,
        ["feed", "header"],
        [F.asc("surprise"), F.asc("column_name")],
        1,
        "choice",
    )
    suggested = F.when(F.col("fit") >= min_fit, F.col("column_name")).otherwise(
        F.col("mapped_column")
    )
    closest = F.col("column_name").alias("closest_column")
    return best_matches.select(
        "feed", "header", suggested.alias("suggested_column"), closest, "fit"
    )
