"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.queries.storage`."""

from tallyhouse.queries import common_sql as sql
from tallyhouse.queries.common_sql import STAGED_HR, STAGED_INVENTORY, STAGED_SALES

SINK_PARQUET = f"SELECT * FROM {STAGED_SALES}"
SCAN_PARQUET = f"SELECT * FROM {STAGED_INVENTORY}"

# CSV does not distinguish empty strings from nulls.
STAGING_CSV_FALLBACK = (
    f"SELECT * REPLACE (nullif(note, '') AS note) FROM {STAGED_SALES}"
)
SINK_CSV_FALLBACK = f"SELECT * REPLACE (nullif(note, '') AS note) FROM {STAGED_HR}"
SCAN_CSV_FALLBACK = f"SELECT * REPLACE (nullif(product_code, '') AS product_code) FROM {STAGED_INVENTORY}"

SINK_WAREHOUSE = """
    SELECT 'fact_sales' AS table_name, 1 AS version, count(*) AS row_count FROM staged_sales
    UNION ALL SELECT 'fact_inventory_snapshot', 1, count(*) FROM staged_inventory
"""

SCAN_WAREHOUSE = f"""
    SELECT sale_date::DATE AS sale_date, quantity, unit_price, discount_percent, sales_amount, profit_margin
    FROM {STAGED_SALES}
"""

WAREHOUSE_SQL_READ = f"""
    SELECT fact_table, {sql.date_id("moment")} AS date_id, moment::DATE AS calendar_date, count(*) AS row_count,
           coalesce(sum(quantity), 0) AS units, coalesce(sum(sales_amount), 0) AS amount
    FROM (SELECT 'fact_sales' AS fact_table, sale_date AS moment, quantity, sales_amount FROM {STAGED_SALES}
          UNION ALL SELECT 'fact_inventory_snapshot', snapshot_date, stock_qty, total_value FROM {STAGED_INVENTORY})
    WHERE moment IS NOT NULL GROUP BY 1, 2, 3
"""
