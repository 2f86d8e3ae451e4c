"""DuckDB reference queries for :mod:`tallyhouse.queries.features`."""

from tallyhouse.feeds import HR, INVENTORY, SALES, Feed
from tallyhouse.operators.features import get_feature_names
from tallyhouse.queries import common_sql as sql
from tallyhouse.queries.common_sql import STAGED_HR, STAGED_INVENTORY, STAGED_SALES

_AGGREGATES = {
    "sales": """
        coalesce(sum(sales_amount), 0) AS sales_amount_total, coalesce(sum(quantity), 0) AS sales_qty_total,
        avg(discount_percent) AS avg_discount, avg(profit_margin) AS avg_profit_margin""",
    "hr": """
        avg(performance_score) AS perf_score_avg, avg(hours_worked) AS hours_worked_avg,
        avg(overtime_hours) / nullif(avg(overtime_hours) + 1e-9, 0) AS overtime_ratio,
        avg(salary) AS salary_avg, avg(bonus) AS bonus_avg""",
    "inventory": """
        avg(stock_qty) AS inv_stock_avg, (count(*) FILTER (stock_qty <= 0))::DOUBLE AS inv_stockouts,
        avg(stock_qty - reorder_level) AS inv_reorder_gap_avg, avg(unit_cost) AS unit_cost_avg,
        coalesce(sum(total_value), 0) AS inv_value_total""",
}


def monthly(relation: str, feed: Feed, group_key: str = "") -> str:
    return f"""SELECT {group_key} {sql.month(feed.date_column)} AS month, {_AGGREGATES[feed.name]}
               FROM {relation} WHERE {feed.date_column} IS NOT NULL GROUP BY ALL"""


def join_monthly_features(
    sales: str = STAGED_SALES,
    hr: str | None = STAGED_HR,
    inventory: str | None = STAGED_INVENTORY,
) -> str:
    """Build SQL that computes the 14 monthly features from three relations. Pass None for an unavailable feed."""

    def build_feed_query(relation: str | None, feed: Feed) -> str:
        zero_cols = ", ".join(
            f"0::DOUBLE AS {name}" for name in get_feature_names(feed)
        )
        return (
            monthly(relation, feed)
            if relation
            else f"SELECT month, {zero_cols} FROM ({monthly(sales, SALES)})"
        )

    return f"""
        SELECT * FROM ({monthly(sales, SALES)})
        FULL JOIN ({build_feed_query(hr, HR)}) USING (month) FULL JOIN ({build_feed_query(inventory, INVENTORY)}) USING (month)
        WHERE EXISTS (FROM {sales})"""


def _imputed(query: str, columns: list[str], count_column: str | None = None) -> str:
    imputed_cols = ", ".join(
        f"coalesce(t.{name}, median(t.{name}) OVER ()) AS {name}" for name in columns
    )
    imputed_count = " + ".join(
        f"(t.{name} IS NULL AND count(t.{name}) OVER () > 0)::INT" for name in columns
    )
    return f"SELECT * REPLACE ({imputed_cols}), {f'{imputed_count} AS {count_column}' if count_column else ''} FROM ({query}) t"


def _standardized(query: str, columns: list[str]) -> str:
    z_scores = ", ".join(
        f"""if(stddev_pop({name}) OVER () <= count(*) OVER () * 2.2e-16 * abs(avg({name}) OVER ()), 0,
               ({name} - favg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS {name}"""
        for name in columns
    )
    return f"SELECT * REPLACE ({z_scores}) FROM ({_imputed(query, columns)})"


MONTHLY_SALES = monthly(STAGED_SALES, SALES)
MONTHLY_HR = monthly(STAGED_HR, HR)
MONTHLY_INVENTORY = monthly(STAGED_INVENTORY, INVENTORY)
SORT_BY_MONTH = f"{MONTHLY_SALES} ORDER BY month"
JOIN_MONTHS_OUTER = join_monthly_features()
FEATURES_MONTHLY = f"{join_monthly_features()} ORDER BY month"
FEATURES_OVERTIME_SHARE = f"""
    SELECT month, {", ".join(get_feature_names()).replace("overtime_ratio", "overtime_share")}
    FROM ({join_monthly_features()})
    LEFT JOIN (SELECT {sql.month("review_date")} AS month,
                      sum(overtime_hours) / nullif(sum(hours_worked), 0) AS overtime_share
               FROM {STAGED_HR} WHERE overtime_hours IS NOT NULL AND hours_worked IS NOT NULL GROUP BY 1) USING (month)
    ORDER BY month
"""
SELECT_NUMERIC = f"SELECT * EXCLUDE (month) FROM ({join_monthly_features()})"
ZERO_FILL_DOMAIN = join_monthly_features(hr=None, inventory=None)
FEATURES_MISSING_DOMAIN = f"""
    SELECT 'no_hr' AS scenario, * FROM ({join_monthly_features(hr=None)})
    UNION ALL SELECT 'no_inventory', * FROM ({join_monthly_features(inventory=None)})
    UNION ALL SELECT 'sales_only', * FROM ({ZERO_FILL_DOMAIN})
"""
FEATURES_IMPUTED = _imputed(
    join_monthly_features(), get_feature_names(), "imputed_features"
)
FEATURES_STANDARDIZED = _standardized(join_monthly_features(), get_feature_names())

PRODUCT_MONTH_FEATURES = f"""
    SELECT * FROM ({monthly(STAGED_SALES, SALES, "coalesce(product_id, 0) AS product_key,")})
    FULL JOIN ({monthly(STAGED_INVENTORY, INVENTORY, f"coalesce({sql.PRODUCT_NUMBER}, 0) AS product_key,")})
    USING (product_key, month)
"""
IMPUTE_MEDIAN = _imputed(PRODUCT_MONTH_FEATURES, get_feature_names(SALES, INVENTORY))
IMPUTE_MEDIAN_ROWS = _imputed(
    f"SELECT * EXCLUDE (note) FROM {STAGED_SALES}", SALES.measures, "imputed_values"
)
COLUMN_MEDIANS = sql.union(
    f"SELECT '{name}' AS column_name, median({name}) AS median FROM {STAGED_SALES}"
    for name in SALES.measures
)
STANDARDIZE = _standardized(
    f"SELECT row_no, {', '.join(HR.measures)} FROM {STAGED_HR}", HR.measures
)
JOIN_GLOBAL_STATS = f"""
    SELECT row_no, salary, median(salary) OVER () AS median_salary, salary - median_salary AS above_median
    FROM {STAGED_HR}
"""
