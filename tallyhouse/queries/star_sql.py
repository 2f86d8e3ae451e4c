"""DuckDB SQL equivalents of :mod:`tallyhouse.queries.star`."""

from tallyhouse.queries import common_sql as sql
from tallyhouse.queries import customers_sql
from tallyhouse.queries.common_sql import (
    PRODUCT_NUMBER,
    STAGED_HR,
    STAGED_INVENTORY,
    STAGED_SALES,
)

_FILLED_CODE = "coalesce(product_code, printf('PRD_%04d', product_id))"


def _calendar(column: str) -> str:
    return f"""year({column})::INT AS year, quarter({column})::INT AS quarter, month({column})::INT AS month,
        day({column})::INT AS day_of_month, isodow({column})::INT AS day_of_week, isodow({column}) >= 6 AS is_weekend"""


def _date_spine(relation: str, column: str) -> str:
    series = (
        f"generate_series(min({column})::DATE, max({column})::DATE, INTERVAL 1 DAY)"
    )
    return f"(SELECT unnest({series})::DATE AS date FROM {relation})"


def _distinct(relation: str, column: str) -> str:
    return f"(SELECT DISTINCT {column} FROM {relation} WHERE {column} IS NOT NULL)"


def _catalogue(inventory: str) -> str:
    return f"""(SELECT DISTINCT {PRODUCT_NUMBER} AS product_id, product_code, category_id FROM {inventory}
                WHERE category_id IS NOT NULL AND {PRODUCT_NUMBER} IS NOT NULL)"""


def _employee_profiles(hr: str) -> str:
    return f"""(
        SELECT employee_id, first(department_id ORDER BY row_no) FILTER (department_id IS NOT NULL) AS department_id,
               median(salary) AS salary, median(bonus) AS bonus
        FROM {hr} WHERE employee_id IS NOT NULL GROUP BY employee_id)"""


def sales_fact(sales: str, extra_columns: str = "") -> str:
    return f"""
        SELECT sale_id, {sql.date_id("sale_date")} AS date_id, coalesce(product_id, 0) AS product_key,
               coalesce(customer_id, 0) AS customer_key, coalesce(store_id, 0) AS store_key, 0::BIGINT AS employee_key,
               quantity, unit_price, discount_percent, sales_amount, profit_margin, {extra_columns}
        FROM {sales}"""


def tables(
    sales: str = STAGED_SALES, inventory: str = STAGED_INVENTORY, hr: str = STAGED_HR
) -> dict[str, str]:
    """Map each star schema table name to the SELECT statement that builds it from the given relations."""
    return {
        "dim_date": f"""
            SELECT {sql.date_id("date")} AS date_id, date, {_calendar("date")} FROM {_date_spine(sales, "sale_date")}""",
        "dim_product": f"""
            SELECT product_id AS product_key, product_id, {_FILLED_CODE} AS product_code, category_id
            FROM {_distinct(sales, "product_id")} LEFT JOIN {_catalogue(inventory)} USING (product_id)
            UNION ALL SELECT 0, 0, 'UNKNOWN', NULL WHERE NOT EXISTS (FROM {sales} WHERE product_id = 0)""",
        "dim_customer": f"SELECT * FROM {customers_sql.dimension(sales)}",
        "dim_store": f"""
            SELECT store_id AS store_key, store_id, 'Store ' || store_id AS store_name, 'retail' AS store_type
            FROM {_distinct(sales, "store_id")}
            UNION ALL SELECT 0, 0, 'UNKNOWN', 'UNKNOWN' WHERE NOT EXISTS (FROM {sales} WHERE store_id = 0)""",
        "dim_employee": f"""
            SELECT employee_id AS employee_key, * FROM {_employee_profiles(hr)}
            UNION ALL SELECT 0, 0, NULL, NULL, NULL WHERE NOT EXISTS (FROM {hr} WHERE employee_id = 0)""",
        "fact_sales": sales_fact(sales),
        "fact_inventory_snapshot": f"""
            SELECT inventory_id, {sql.date_id("snapshot_date")} AS date_id,
                   coalesce({PRODUCT_NUMBER}, 0) AS product_key, coalesce(warehouse_id, 0) AS warehouse_key,
                   stock_qty, reorder_level, unit_cost, total_value
            FROM {inventory}""",
    }


def summary(table_queries: dict[str, str]) -> str:
    control_columns = {
        "dim_customer": "monetary",
        "dim_employee": "salary",
        "fact_sales": "sales_amount",
        "fact_inventory_snapshot": "total_value",
    }
    totals = {
        name: f"coalesce(sum({column}), 0)" for name, column in control_columns.items()
    }
    return sql.union(f"""SELECT '{name}' AS table_name, count(*) AS row_count,
                   count(*) FILTER ({"date_id IS NULL" if name.startswith("fact") else "false"}) AS undated_rows,
                   {totals.get(name, "NULL")}::DOUBLE AS control_total
            FROM ({query})""" for name, query in table_queries.items())


STAR = tables()
DIM_DATE = STAR["dim_date"]
DIM_PRODUCT = STAR["dim_product"]
DIM_CUSTOMER = STAR["dim_customer"]
DIM_STORE = STAR["dim_store"]
DIM_EMPLOYEE = STAR["dim_employee"]
FACT_SALES = STAR["fact_sales"]
FACT_INVENTORY_SNAPSHOT = STAR["fact_inventory_snapshot"]
BUILD_STAR = summary(STAR)
ROW_COUNTS = f"SELECT table_name, row_count FROM ({BUILD_STAR})"

DIM_PRODUCT_CURRENT = f"""
    WITH latest AS (
        SELECT product_id, product_code, category_id,
               count(DISTINCT (product_code, category_id)) OVER (PARTITION BY product_id) AS variants
        FROM (SELECT {PRODUCT_NUMBER} AS product_id, * FROM staged_inventory WHERE category_id IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC NULLS LAST, row_no DESC) = 1)
    SELECT product_id AS product_key, product_id, {_FILLED_CODE} AS product_code, category_id,
           coalesce(variants, 0) AS variants
    FROM {_distinct(STAGED_SALES, "product_id")} LEFT JOIN latest USING (product_id)
    UNION ALL SELECT 0, 0, 'UNKNOWN', NULL, 0 WHERE NOT EXISTS (FROM staged_sales WHERE product_id = 0)
"""

DATE_BOUNDS = """
    SELECT min(sale_date)::DATE AS first_day, max(sale_date)::DATE AS last_day, last_day + 1 AS anchor_day
    FROM staged_sales
"""
DATE_SPINE = f"SELECT * FROM {_date_spine(STAGED_INVENTORY, 'snapshot_date')}"
DATE_TO_KEY = f"SELECT sale_id, sale_date, {sql.date_id('sale_date')} AS date_id FROM staged_sales"
KEY_TO_DATE = f"""
    SELECT inventory_id, {sql.date_id("snapshot_date")} AS date_id, snapshot_date::DATE AS date FROM staged_inventory
"""
MONTH_FLOOR = f"SELECT row_no, {sql.month('review_date')} AS month FROM staged_hr"
CALENDAR_ATTRIBUTES = f"SELECT sale_id, {_calendar('sale_date')} FROM staged_sales"
CODE_TO_ID = (
    f"SELECT row_no, product_code, {PRODUCT_NUMBER} AS product_id FROM staged_inventory"
)
DROP_NULL_KEYS = f"SELECT * FROM {_catalogue(STAGED_INVENTORY)}"
DISTINCT_KEYS = """
    SELECT DISTINCT store_id, product_id FROM staged_sales WHERE store_id IS NOT NULL AND product_id IS NOT NULL
"""
JOIN_PRODUCT_LOOKUP = f"""
    SELECT * FROM {_distinct(STAGED_SALES, "product_id")} LEFT JOIN {_catalogue(STAGED_INVENTORY)} USING (product_id)
"""
FILL_PRODUCT_CODE = f"""
    SELECT product_id, {_FILLED_CODE} AS product_code, category_id, j.product_code IS NULL AS is_built
    FROM ({JOIN_PRODUCT_LOOKUP}) j
"""
STORE_LABEL = f"SELECT store_id, 'Store ' || store_id AS store_name FROM {_distinct(STAGED_SALES, 'store_id')}"
UNKNOWN_MEMBER = f"""
    SELECT warehouse_id AS warehouse_key, true AS is_known FROM {_distinct(STAGED_INVENTORY, "warehouse_id")}
    UNION ALL SELECT 0, false WHERE NOT EXISTS (FROM staged_inventory WHERE warehouse_id = 0)
"""
EMPLOYEE_PROFILE = f"SELECT * FROM {_employee_profiles(STAGED_HR)}"
DEFAULT_FOREIGN_KEYS = (
    f"SELECT sale_id, product_key, customer_key, store_key FROM ({FACT_SALES})"
)
PROJECT_COLUMNS = sales_fact(STAGED_SALES, "note AS remark")
