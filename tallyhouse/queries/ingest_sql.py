"""DuckDB SQL equivalents of :mod:`tallyhouse.queries.ingest`. Excludes the workbooks, which DuckDB cannot open."""

from tallyhouse.feeds import HR, INVENTORY, SALES
from tallyhouse.queries import common_sql as sql

INGEST_SALES = f"SELECT * FROM {sql.ingested(SALES)}"
INGEST_INVENTORY = f"SELECT * FROM {sql.ingested(INVENTORY)}"
INGEST_HR = f"SELECT * FROM {sql.ingested(HR)}"

_MEASURE_TEXTS = sql.union_per_measure(
    lambda feed, measure: f"SELECT {measure}.text AS cell_text FROM raw_{feed.name}"
)
PARSE_LOCALE_NUMBER = f"""
    SELECT cell_text, count(*) AS cells, {sql.number("cell_text")} AS parsed
    FROM ({_MEASURE_TEXTS}) WHERE cell_text IS NOT NULL GROUP BY cell_text
"""

COERCE_NUMERIC = (
    f"SELECT row_no, {', '.join(SALES.measures)} FROM {sql.delivered(SALES)}"
)

_DATES = sql.union_per_feed(
    lambda feed: f"SELECT '{feed.name}' AS feed, row_no, {feed.date_column} AS parsed FROM {sql.delivered(feed)}"
)
COERCE_DATES = f"SELECT *, {sql.date_id('parsed')} AS date_id, {sql.month('parsed')} AS month FROM ({_DATES})"

DEDUP_ROWS = (
    f"SELECT min(row_no) AS row_no, {sql.content(HR)} FROM {sql.STAGED_HR} GROUP BY ALL"
)
