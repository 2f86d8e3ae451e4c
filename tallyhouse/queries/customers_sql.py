"""DuckDB reference queries for :mod:`tallyhouse.queries.customers`."""

from tallyhouse.queries import common_sql as sql
from tallyhouse.queries.common_sql import STAGED_SALES

_METRICS = ("recency_days", "frequency", "monetary")


def metrics(sales: str = STAGED_SALES, anchor: str | None = None) -> str:
    anchor = anchor or f"(SELECT max(sale_date) + INTERVAL 24 HOUR FROM {sales})"
    return f"""(
        SELECT customer_id, max(sale_date) AS last_sale,
               floor((epoch_us({anchor}) - epoch_us(max(sale_date))) / 86400e6)::BIGINT AS recency_days,
               count(sale_id) AS frequency, {sql.decimal_total("sales_amount")} AS monetary
        FROM {sales} WHERE customer_id IS NOT NULL GROUP BY customer_id)"""


def scored(customers: str, partition_clause: str = "") -> str:
    """Build SQL that assigns RFM scores and segments.

    A value exceeds a quintile threshold if and only if the count of smaller values exceeds the threshold's index.
    """

    def build_quintile_expr(metric: str) -> str:
        count_below = (
            f"(rank() OVER ({partition_clause} ORDER BY {metric} NULLS LAST) - 1)"
        )
        last_index = f"(count({metric}) OVER ({partition_clause}) - 1)"
        return (
            "(1 + "
            + " + ".join(
                f"({count_below} * 100 > {last_index} * {p})::INT"
                for p in (20, 40, 60, 80)
            )
            + ")"
        )

    return f"""(
        SELECT *, r_score + f_score + m_score AS segment_score,
               CASE WHEN segment_score >= 12 THEN 'VIP' WHEN segment_score >= 9 THEN 'Loyal'
                    WHEN segment_score >= 6 THEN 'Regular' ELSE 'At Risk' END AS segment_label
        FROM (SELECT *, if(recency_days IS NULL, 1, 6 - {build_quintile_expr("recency_days")}) AS r_score,
                     {build_quintile_expr("frequency")} AS f_score, {build_quintile_expr("monetary")} AS m_score
              FROM {customers}))"""


def dimension(sales: str = STAGED_SALES) -> str:
    return f"""(
        SELECT customer_id AS customer_key, * EXCLUDE (customer_id, last_sale) FROM {scored(metrics(sales))}
        UNION ALL BY NAME
        SELECT 0::BIGINT AS customer_key WHERE NOT EXISTS (FROM {sales} WHERE customer_id = 0))"""


RFM_METRICS = f"SELECT * EXCLUDE (last_sale) FROM {metrics()}"
QUINTILE_SCORE = (
    f"SELECT customer_id, r_score, f_score, m_score FROM {scored(metrics())}"
)
SEGMENT_LABEL = (
    f"SELECT customer_id, segment_score, segment_label FROM {scored(metrics())}"
)

_SEGMENTATION = "SELECT * EXCLUDE (last_sale) RENAME (segment_score AS segment) FROM "
RFM_SEGMENTATION = _SEGMENTATION + scored(metrics())
RFM_SEGMENTATION_ANCHORED = _SEGMENTATION + scored(
    metrics(anchor="TIMESTAMP '2023-12-01 00:00:00'")
)

EXACT_QUANTILES = sql.union(
    f"""SELECT '{metric}' AS metric, quantile_cont(x, 0.2) AS p20, quantile_cont(x, 0.4) AS p40,
               quantile_cont(x, 0.6) AS p60, quantile_cont(x, 0.8) AS p80
        FROM (SELECT {metric}::DOUBLE AS x FROM {metrics()})"""
    for metric in _METRICS
)

RFM_QUINTILE_CUTS = sql.union(f"""SELECT '{metric}' AS metric, percentile, cut,
               coalesce(len(list_filter(xs, lambda x: x <= cut)), 0) AS customers_at_or_below
        FROM (SELECT xs, percentile, (len(xs) - 1) * percentile AS hundredths, xs[hundredths // 100 + 1] AS low,
                     low + (coalesce(xs[hundredths // 100 + 2], low) - low) * (hundredths % 100) / 100 AS cut
              FROM (SELECT list({metric}::DOUBLE ORDER BY {metric}) FILTER ({metric} IS NOT NULL) AS xs,
                           unnest([20, 40, 60, 80]) AS percentile
                    FROM {metrics()}))""" for metric in _METRICS)

SEGMENT_REVENUE = f"""
    SELECT *, revenue / nullif((SELECT {sql.decimal_total("sales_amount")} FROM {STAGED_SALES}), 0) AS revenue_share
    FROM (SELECT coalesce(d.segment_label, 'UNKNOWN') AS segment_label, count(DISTINCT customer_id) AS customers,
                 count(*) AS sale_rows, {sql.decimal_total("sales_amount")} AS revenue
          FROM {STAGED_SALES} JOIN {dimension()} d ON customer_key = coalesce(customer_id, 0) GROUP BY 1)
"""

_DATED_SALES = f"(SELECT * FROM {STAGED_SALES} WHERE sale_date IS NOT NULL)"
_YEARLY_METRICS = f"""(
    SELECT y.year, customer_id, floor((epoch_us(y.anchor) - epoch_us(max(sale_date))) / 86400e6) AS recency_days,
           count(sale_id) AS frequency, {sql.decimal_total("sales_amount")} AS monetary
    FROM (SELECT year(sale_date)::INT AS year, max(sale_date) + INTERVAL 24 HOUR AS anchor FROM {_DATED_SALES} GROUP BY 1) y
    JOIN {_DATED_SALES} ON year(sale_date) <= y.year
    WHERE customer_id IS NOT NULL GROUP BY y.year, y.anchor, customer_id)"""
SEGMENT_MIGRATION = f"""
    SELECT year, from_label, to_label, count(*) AS customers
    FROM (SELECT year, lag(segment_label, 1, 'New') OVER (PARTITION BY customer_id ORDER BY year) AS from_label,
                 segment_label AS to_label
          FROM {scored(_YEARLY_METRICS, "PARTITION BY year")})
    GROUP BY ALL
"""

CUSTOMER_COHORT_RETENTION = f"""
    WITH purchases AS (
        SELECT customer_id, sales_amount, {sql.month("sale_date")} AS month,
               min({sql.month("sale_date")}) OVER (PARTITION BY customer_id) AS cohort_month
        FROM {_DATED_SALES} WHERE customer_id IS NOT NULL),
    cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY 1)
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
           coalesce(sum(sales_amount), 0) AS revenue
    FROM purchases JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3
"""

CUSTOMER_REVENUE_PARETO = f"""
    SELECT customer_id, monetary, row_number() OVER ranking AS revenue_rank,
           sum(monetary) OVER ranking / sum(monetary) OVER () AS cumulative_share
    FROM {metrics()} WHERE monetary > 0 WINDOW ranking AS (ORDER BY monetary DESC, customer_id)
"""
