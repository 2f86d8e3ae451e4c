"""DuckDB SQL equivalents of :mod:`tallyhouse.queries.streams`, written as batch queries over all deliveries."""

from tallyhouse.feeds import HR, INVENTORY, SALES
from tallyhouse.queries import common_sql as sql
from tallyhouse.queries import customers_sql, features_sql, star_sql

STREAM_FACT_SALES = star_sql.sales_fact(sql.ingested(SALES))

STREAM_FEATURES_MONTHLY = features_sql.join_monthly_features(
    sql.ingested(SALES), sql.ingested(HR), sql.ingested(INVENTORY)
)

STREAM_CUSTOMER_RFM = (
    f"SELECT * FROM {customers_sql.scored(customers_sql.metrics(sql.ingested(SALES)))}"
)

STREAM_INVENTORY_POSITION = f"""
    SELECT product_key, warehouse_key, snapshot_date, stock_qty, reorder_level, unit_cost, total_value,
           CASE WHEN stock_qty <= 0 THEN 'stockout' WHEN stock_qty <= reorder_level THEN 'reorder' ELSE 'ok' END
               AS status
    FROM {sql.latest_stock_counts(sql.delivered(INVENTORY))}
"""

STREAM_DAILY_SALES_LATENESS = f"""
    SELECT sale_day, store_key,
           count(*) FILTER (NOT late) AS on_time_rows,
           coalesce(sum(sales_amount) FILTER (NOT late), 0) AS on_time_revenue,
           count(*) FILTER (late) AS late_rows, coalesce(sum(sales_amount) FILTER (late), 0) AS late_revenue
    FROM (SELECT sale_date::DATE AS sale_day, coalesce(store_id, 0) AS store_key, sales_amount,
                 received_at::DATE - sale_day > 7 AS late
          FROM {sql.delivered(SALES)} WHERE sale_date IS NOT NULL
          QUALIFY row_no = min(row_no) OVER (PARTITION BY {sql.content(SALES)}))
    GROUP BY 1, 2
"""
