"""DuckDB SQL fragments shared by the reference queries. Each relation is a parenthesised SELECT."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from tallyhouse.feeds import FEEDS, HR, INVENTORY, SALES, Feed


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def union_per_feed(build_query: Callable[[Feed], str]) -> str:
    return union(map(build_query, FEEDS))


def union_per_measure(build_query: Callable[[Feed, str], str]) -> str:
    return union(
        build_query(feed, measure) for feed in FEEDS for measure in feed.measures
    )


def nan_to_null(expr: str) -> str:
    return f"if(isnan({expr}), NULL, {expr})"


def number(text: str) -> str:
    """Build SQL that parses a string as a number. DuckDB has no lookbehind, so thousands dots are marked in two passes."""
    stripped = rf"replace(regexp_replace({text}, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'), ' ', '')"
    normalized = f"""CASE WHEN regexp_matches({text}, ',[^.]*$') THEN replace(replace({stripped}, '.', ''), ',', '.')
                      ELSE replace({stripped}, ',', '') END"""
    for _ in range(2):
        normalized = rf"regexp_replace({normalized}, '(\d)\.(\d{{3}})\b', '\1~\2', 'g')"
    digits = r"\d+(_\d+)*"
    number_pattern = rf"(?i)^[+-]?(({digits}(\.({digits})?)?|\.{digits})(e[+-]?{digits})?|inf|infinity)$"
    numeric_text = f"replace(regexp_extract(replace({normalized}, '~', ''), '{number_pattern}'), '_', '')"
    return f"CASE WHEN NOT contains({text}, '~') THEN try_cast({numeric_text} AS DOUBLE) END"


def timestamp(text: str) -> str:
    """Build SQL that parses a business date string as a timestamp."""
    text = f"trim({text}, ' ')"
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    timestamp_pattern = (
        rf"\d{{4}}-\d\d-\d\d([ T]{time_pattern})?|\d\d?/\d\d?/\d{{4}}( {time_pattern})?"
    )
    formats = "['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y', '%m/%d/%Y %H:%M:%S']"
    parsed = f"try_strptime({text}, {formats})"
    return f"CASE WHEN regexp_full_match({text}, '{timestamp_pattern}') AND year({parsed}) BETWEEN 1678 AND 2261 THEN {parsed} END"


def date_id(timestamp_expr: str) -> str:
    return f"strftime({timestamp_expr}, '%Y%m%d')::INT"


def month(timestamp_expr: str) -> str:
    return f"date_trunc('month', {timestamp_expr})::DATE"


def decimal_total(expr: str) -> str:
    return f"coalesce(sum(({expr})::DECIMAL(38, 9)), 0)::DOUBLE"


PRODUCT_NUMBER = "try_cast(regexp_extract(product_code, '[0-9]+$') AS BIGINT)"


def content(feed: Feed) -> str:
    """Return the comma-separated columns used to deduplicate a feed."""
    return ", ".join(feed.columns if feed is INVENTORY else [*feed.columns, "note"])


def staged(feed: Feed) -> str:
    cleaned = ", ".join(
        f"{nan_to_null(measure)} AS {measure}" for measure in feed.measures
    )
    return f"(SELECT * REPLACE ({cleaned}) FROM staged_{feed.name})"


def delivered(feed: Feed) -> str:
    """Build SQL that parses the measures and dates of a feed's extract."""
    parsed_cols = [
        f"coalesce({nan_to_null(f'r.{m}.num')}, {number(f'r.{m}.text')}) AS {m}"
        for m in feed.measures
    ]
    parsed_cols.append(f"{timestamp(f'r.{feed.date_column}')} AS {feed.date_column}")
    return f"(SELECT * REPLACE ({', '.join(parsed_cols)}) FROM raw_{feed.name} r)"


def ingested(feed: Feed) -> str:
    """Build SQL that parses and deduplicates a feed's extract."""
    return f"(SELECT min(row_no) AS row_no, {content(feed)} FROM {delivered(feed)} GROUP BY ALL)"


def new_rows(feed: Feed) -> str:
    """Build SQL that selects the ingested rows not already in staging, using a null-safe anti join."""
    join_condition = " AND ".join(
        f"n.{name} IS NOT DISTINCT FROM s.{name}" for name in content(feed).split(", ")
    )
    return f"(SELECT n.* FROM {ingested(feed)} n ANTI JOIN {staged(feed)} s ON {join_condition})"


STAGED_SALES = staged(SALES)
STAGED_INVENTORY = staged(INVENTORY)
STAGED_HR = staged(HR)


def valid_stock_counts(inventory: str) -> str:
    """Build SQL that selects stock counts with a non-null product number, warehouse, date and quantity."""
    return f"""(
        SELECT * FROM (SELECT {PRODUCT_NUMBER} AS product_key, warehouse_id AS warehouse_key, * FROM {inventory})
        WHERE product_key IS NOT NULL AND warehouse_key IS NOT NULL
          AND snapshot_date IS NOT NULL AND stock_qty IS NOT NULL)"""


def latest_stock_counts(inventory: str) -> str:
    return f"""(
        SELECT * FROM {valid_stock_counts(inventory)}
        QUALIFY row_number() OVER (
            PARTITION BY product_key, warehouse_key ORDER BY snapshot_date DESC, row_no DESC) = 1)"""
