"""DuckDB SQL equivalents of :mod:`tallyhouse.queries.incremental`, each written as a full recomputation."""

from tallyhouse.feeds import FEEDS, HR, INVENTORY, SALES, Feed
from tallyhouse.plans.star import STAR
from tallyhouse.queries import common_sql as sql
from tallyhouse.queries import customers_sql, features_sql, star_sql
from tallyhouse.queries.common_sql import STAGED_SALES


def _union_with_history(feed: Feed, incoming: str, origin: str) -> str:
    """Union staged and incoming rows, adding their ``origin`` and a ``row_no`` that sorts incoming rows last."""
    position = "NULL" if feed is SALES else "row_no"
    return f"""(
        SELECT (0, {position}) AS row_no, {sql.content(feed)}, 'staged' AS origin FROM {sql.staged(feed)}
        UNION ALL SELECT (1, row_no), {sql.content(feed)}, '{origin}' FROM {incoming})"""


def _with_new_rows(feed: Feed) -> str:
    return _union_with_history(feed, sql.new_rows(feed), "new")


def _with_deliveries(feed: Feed) -> str:
    return _union_with_history(feed, sql.delivered(feed), "raw")


STAGING_MERGE_DELIVERIES = f"SELECT * EXCLUDE (row_no) FROM {_with_new_rows(SALES)}"

_IS_CORRECTED = "coalesce(sale_id IN (SELECT sale_id FROM raw_sales WHERE sale_id IS NOT NULL), false)"
_LATEST_DELIVERED_SALES = f"""(
    SELECT {sql.content(SALES)} FROM {sql.delivered(SALES)} WHERE sale_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY sale_id))"""
_UPSERTED = f"""(
    SELECT *, 'kept' AS change FROM {STAGED_SALES} WHERE NOT {_IS_CORRECTED}
    UNION ALL SELECT *, if(sale_id IN (SELECT sale_id FROM staged_sales), 'updated', 'inserted') FROM {_LATEST_DELIVERED_SALES})"""
FACT_SALES_UPSERT = star_sql.sales_fact(_UPSERTED, "change")

MONTHLY_SALES_REFRESH = f"""
    SELECT *, month IN (SELECT {sql.month("sale_date")}
                        FROM (FROM {_LATEST_DELIVERED_SALES} UNION ALL FROM {STAGED_SALES} WHERE {_IS_CORRECTED})
                        WHERE sale_date IS NOT NULL) AS refreshed
    FROM ({features_sql.monthly(_UPSERTED, SALES)})
"""

FACT_INVENTORY_UPSERT = f"""
    SELECT inventory_id, {sql.date_id("snapshot_date")} AS date_id, {sql.PRODUCT_NUMBER} AS product_key,
           warehouse_id AS warehouse_key, stock_qty, reorder_level, unit_cost, total_value, origin
    FROM {_with_deliveries(INVENTORY)}
    WHERE date_id IS NOT NULL AND product_key IS NOT NULL AND warehouse_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date_id, product_key, warehouse_key ORDER BY row_no DESC) = 1
"""

DIM_PRODUCT_MERGE = f"""
    WITH earlier AS ({star_sql.DIM_PRODUCT}),
         later AS ({star_sql.tables(_with_deliveries(SALES), _with_deliveries(INVENTORY))["dim_product"]})
    SELECT *, 'kept' AS change FROM (FROM earlier INTERSECT FROM later)
    UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""

DIM_EMPLOYEE_HISTORY = f"""
    WITH daily AS (
        SELECT employee_id, review_date::DATE AS day, last(department_id ORDER BY row_no) AS department_id
        FROM {_with_deliveries(HR)}
        WHERE employee_id IS NOT NULL AND department_id IS NOT NULL AND review_date IS NOT NULL GROUP BY 1, 2),
    moves AS (
        FROM daily
        QUALIFY department_id IS DISTINCT FROM lag(department_id) OVER (PARTITION BY employee_id ORDER BY day))
    SELECT employee_id AS employee_key, (row_number() OVER stays)::INT AS version_no, department_id,
           day AS valid_from, lead(day) OVER stays AS valid_to, valid_to IS NULL AS is_current
    FROM moves WINDOW stays AS (PARTITION BY employee_id ORDER BY day)
"""

DIM_CUSTOMER_REFRESH = f"""
    WITH all_sales AS MATERIALIZED {_with_new_rows(SALES)}
    SELECT later.*, earlier.segment_label AS previous_label
    FROM {customers_sql.dimension("all_sales")} later LEFT JOIN ({star_sql.DIM_CUSTOMER}) earlier USING (customer_key)
"""

WAREHOUSE_VERSIONED_REBUILD = f"""
    WITH all_sales AS MATERIALIZED {_with_new_rows(SALES)},
         all_inventory AS MATERIALIZED {_with_new_rows(INVENTORY)},
         all_hr AS MATERIALIZED {_with_new_rows(HR)}
    SELECT 1 AS version, *, false AS is_current FROM ({star_sql.BUILD_STAR})
    UNION ALL SELECT 2, *, true FROM ({star_sql.summary(star_sql.tables("all_sales", "all_inventory", "all_hr"))})
"""

WAREHOUSE_RETENTION = f"""
    WITH kept AS MATERIALIZED ({WAREHOUSE_VERSIONED_REBUILD})
    SELECT 2 * version - 1 AS version, table_name, true AS retained, version = 1 AS is_current, row_count, control_total
    FROM kept UNION ALL SELECT 2, table_name, false, false, NULL, NULL FROM kept WHERE version = 1
"""


def _monthly_totals(
    name: str, query: str, date_expr: str, control_column: str | None
) -> str:
    control_total = (
        f"coalesce(sum({control_column}), 0)" if control_column else "NULL::DOUBLE"
    )
    return f"""SELECT '{name}' AS table_name, {sql.month(date_expr)} AS month, count(*) AS row_count,
                      {control_total} AS control_total
               FROM ({query}) GROUP BY 2"""


_CURRENT_TABLES = star_sql.STAR | {"fact_sales": FACT_SALES_UPSERT}
_DATE_EXPRESSIONS = {
    True: "make_date(date_id // 10000, date_id // 100 % 100, 1)",
    False: "NULL::DATE",
}
WAREHOUSE_PLAIN_PARQUET = sql.union(
    [
        _monthly_totals(
            f"stg_{feed.name}", sql.staged(feed), feed.date_column, feed.control_measure
        )
        for feed in FEEDS
    ]
    + [
        _monthly_totals(
            table.name,
            _CURRENT_TABLES[table.name],
            _DATE_EXPRESSIONS[table.is_fact],
            table.control_column,
        )
        for table in STAR
    ]
)
