"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.queries.trade`."""

from tallyhouse.queries import common_sql as sql
from tallyhouse.queries.common_sql import STAGED_HR, STAGED_INVENTORY, STAGED_SALES
from tallyhouse.queries.star_sql import DIM_CUSTOMER, DIM_PRODUCT_CURRENT

_DATED_SALES = f"(SELECT * FROM {STAGED_SALES} WHERE sale_date IS NOT NULL)"

SALES_CALENDAR_ROLLUP = f"""
    SELECT period, store_key, count(*) AS sale_rows, count(DISTINCT customer_id) AS customers,
           coalesce(sum(quantity), 0) AS units, coalesce(sum(sales_amount), 0) AS revenue,
           coalesce(sum(sales_amount) FILTER (isodow(sale_date) >= 6), 0) AS weekend_revenue
    FROM (SELECT *, coalesce(store_id, 0) AS store_key,
                 unnest([strftime(sale_date, '%Y-%m'), strftime(sale_date, '%Y-Q') || quarter(sale_date),
                         strftime(sale_date, '%Y'), 'ALL']) AS period
          FROM {_DATED_SALES})
    GROUP BY GROUPING SETS ((period, store_key), (period))
"""

CATEGORY_SEGMENT_SALES = f"""
    SELECT year(sale_date)::INT AS year, quarter(sale_date)::INT AS quarter, category_id,
           coalesce(c.segment_label, 'UNKNOWN') AS segment_label, count(*) AS sale_rows,
           coalesce(sum(sales_amount), 0) AS revenue, coalesce(sum(sales_amount * profit_margin / 100), 0) AS profit
    FROM {_DATED_SALES} s
    JOIN ({DIM_PRODUCT_CURRENT}) p ON product_key = coalesce(s.product_id, 0)
    JOIN ({DIM_CUSTOMER}) c ON customer_key = coalesce(s.customer_id, 0)
    GROUP BY 1, 2, 3, 4
"""

TOP_PRODUCTS_PER_STORE = f"""
    SELECT store_id, year,
           (row_number() OVER (PARTITION BY store_id, year ORDER BY revenue DESC, product_id))::INT AS sales_rank,
           product_id, revenue, units
    FROM (SELECT store_id, year(sale_date)::INT AS year, product_id, {sql.decimal_total("sales_amount")} AS revenue,
                 coalesce(sum(quantity), 0) AS units
          FROM {_DATED_SALES} WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2, 3)
    QUALIFY sales_rank <= 10
"""

STORE_DAILY_TREND = f"""
    WITH sales AS (SELECT coalesce(store_id, 0) AS store_key, sale_date::DATE AS sale_day, * FROM {_DATED_SALES}),
    calendar AS (
        SELECT store_key,
               unnest((SELECT generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY) FROM sales))::DATE
                   AS sale_day
        FROM (SELECT DISTINCT store_key FROM sales))
    SELECT *, sum(revenue) OVER (PARTITION BY store_key ORDER BY sale_day ROWS 6 PRECEDING) AS revenue_7d,
           sum(revenue) OVER (PARTITION BY store_key ORDER BY sale_day ROWS 27 PRECEDING) AS revenue_28d
    FROM (SELECT store_key, sale_day, count(sale_date) AS sale_rows, coalesce(sum(sales_amount), 0) AS revenue
          FROM calendar LEFT JOIN sales USING (store_key, sale_day) GROUP BY 1, 2)
"""

SALES_COST_ASOF = f"""
    WITH costs AS (
        SELECT {sql.PRODUCT_NUMBER} AS number, snapshot_date, arg_max(unit_cost, row_no) AS cost
        FROM {STAGED_INVENTORY} WHERE unit_cost IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY 1, 2)
    SELECT product_id, {sql.month("sale_date")} AS month, count(*) AS sale_rows,
           count(*) FILTER (costed) AS costed_rows, coalesce(sum(sales_amount) FILTER (costed), 0) AS costed_revenue,
           coalesce(sum(quantity * cost) FILTER (costed), 0) AS cost_of_goods,
           costed_revenue - cost_of_goods AS gross_profit
    FROM (SELECT *, cost IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL AS costed
          FROM {_DATED_SALES} s ASOF LEFT JOIN costs ON product_id = number AND sale_date >= snapshot_date)
    WHERE product_id IS NOT NULL GROUP BY 1, 2
"""

REORDER_LIST = f"""
    SELECT product_key, warehouse_key, snapshot_date, stock_qty, reorder_level,
           reorder_level - stock_qty AS shortfall, stock_qty <= 0 AS is_stockout
    FROM {sql.latest_stock_counts(STAGED_INVENTORY)} WHERE stock_qty <= reorder_level
"""

STOCKOUT_EPISODES = f"""
    WITH counts AS (
        SELECT product_key, warehouse_key, snapshot_date, arg_max(stock_qty, row_no) <= 0 AS is_out
        FROM {sql.valid_stock_counts(STAGED_INVENTORY)} GROUP BY 1, 2, 3),
    numbered AS (
        SELECT *, count(*) FILTER (NOT is_out) OVER timeline AS run, lead(snapshot_date) OVER timeline AS next_count
        FROM counts WINDOW timeline AS (PARTITION BY product_key, warehouse_key ORDER BY snapshot_date))
    SELECT product_key, warehouse_key, min(snapshot_date) AS started_at,
           last(next_count ORDER BY snapshot_date) AS restocked_at, count(*) AS snapshots,
           (restocked_at::DATE - started_at::DATE)::INT AS days_out
    FROM numbered WHERE is_out GROUP BY product_key, warehouse_key, run
"""

_LAST_SALE_DATE = "(SELECT max(sale_date)::DATE FROM staged_sales)"
STOCK_COVER_DAYS = f"""
    SELECT product_key, stock_on_hand, coalesce(units, 0) AS units_sold,
           CASE WHEN stock_on_hand IS NOT NULL AND units > 0 THEN greatest(90 * stock_on_hand / units, 0) END
               AS cover_days
    FROM (SELECT product_key, sum(stock_qty) AS stock_on_hand
          FROM {sql.latest_stock_counts(f"(FROM {STAGED_INVENTORY} WHERE snapshot_date::DATE <= {_LAST_SALE_DATE})")} GROUP BY 1)
    FULL JOIN (SELECT product_id AS product_key, {sql.decimal_total("quantity")} AS units FROM {STAGED_SALES}
               WHERE product_id IS NOT NULL AND sale_date::DATE >= {_LAST_SALE_DATE} - 89 GROUP BY 1)
    USING (product_key)
"""

DEPARTMENT_MONTHLY = f"""
    SELECT department_id, {sql.month("review_date")} AS month, count(*) AS reviews,
           count(DISTINCT employee_id) AS employees, avg(performance_score) AS perf_score_avg,
           median(salary) AS salary_median, median(bonus) AS bonus_median,
           sum(overtime_hours) FILTER (hours_worked IS NOT NULL)
               / nullif(sum(hours_worked) FILTER (overtime_hours IS NOT NULL), 0) AS overtime_share
    FROM {STAGED_HR} WHERE review_date IS NOT NULL GROUP BY 1, 2
"""

FACT_INVENTORY_MONTH_END = f"""
    WITH counts AS MATERIALIZED {sql.valid_stock_counts(STAGED_INVENTORY)},
    months AS (SELECT unnest(generate_series({sql.month("min(snapshot_date)")}, {sql.month("max(snapshot_date)")},
                                             INTERVAL 1 MONTH))::DATE AS month FROM counts),
    closing AS (
        FROM counts JOIN months ON {sql.month("snapshot_date")} <= month
        QUALIFY row_number() OVER (
            PARTITION BY product_key, warehouse_key, month ORDER BY snapshot_date DESC, row_no DESC) = 1)
    SELECT product_key, warehouse_key, month, snapshot_date AS counted_at, stock_qty AS closing_stock,
           total_value AS closing_value, (last_day(month) - snapshot_date::DATE)::INT AS age_days,
           stock_qty - lag(stock_qty) OVER (PARTITION BY product_key, warehouse_key ORDER BY month) AS stock_change
    FROM closing
"""
