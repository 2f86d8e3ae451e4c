"""Workforce metrics and employee department history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import HR
from tallyhouse.functions.dates import day_floor, month_floor
from tallyhouse.operators.cleanse import file_order, latest_per_key
from tallyhouse.operators.joins import join_groups
from tallyhouse.operators.quantiles import aggregate_with_medians


def department_monthly(hr: DataFrame) -> DataFrame:
    """Aggregate headcount, performance, median pay and overtime share of hours worked by department and month."""
    keys = ["department_id", "month"]
    reviews = hr.filter("review_date IS NOT NULL").withColumn(
        "month", month_floor("review_date")
    )
    has_hours = F.expr("overtime_hours IS NOT NULL AND hours_worked IS NOT NULL")
    total_overtime, total_hours = (
        F.sum(F.when(has_hours, F.col(name)))
        for name in ("overtime_hours", "hours_worked")
    )
    metrics = aggregate_with_medians(
        reviews,
        keys,
        {"salary_median": "salary", "bonus_median": "bonus"},
        F.count("*").alias("reviews"),
        F.avg("performance_score").alias("perf_score_avg"),
        F.try_divide(total_overtime, total_hours).alias("overtime_share"),
    )
    # Count separately: in a single aggregation, Spark would keep a median buffer for every distinct employee.
    headcount = reviews.groupBy(*keys).agg(
        F.count_distinct("employee_id").alias("employees")
    )
    return join_groups(metrics, headcount, keys).select(
        *keys,
        "reviews",
        "employees",
        "perf_score_avg",
        "salary_median",
        "bonus_median",
        "overtime_share",
    )


def get_department_assignments(hr: DataFrame, precedence: int = 0) -> DataFrame:
    """Extract dated department assignments from reviews. A higher ``precedence`` takes priority over file order."""
    return hr.dropna(subset=["employee_id", "department_id", "review_date"]).select(
        F.col("employee_id").alias("employee_key"),
        day_floor("review_date").alias("day"),
        "department_id",
        F.lit(precedence).alias("precedence"),
        file_order(hr, HR).alias("file_order"),
    )


def get_latest_daily_assignments(assignments: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`get_department_assignments` to the latest row per employee and day."""
    return latest_per_key(
        assignments, ["employee_key", "day"], ["precedence", "file_order"]
    )


def department_history(assignments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension from :func:`get_department_assignments`, versioned on department changes.

    ``valid_to`` is exclusive, and null for the current version. Each window partition holds one row per day, even
    when many employees share an ID.
    """
    employee_window = Window.partitionBy("employee_key").orderBy("day")
    department_changes = (
        get_latest_daily_assignments(assignments)
        .withColumn(
            "stayed",
            F.col("department_id").eqNullSafe(
                F.lag("department_id").over(employee_window)
            ),
        )
        .filter("NOT stayed")
    )
    return department_changes.select(
        "employee_key",
        F.row_number().over(employee_window).alias("version_no"),
        "department_id",
        F.col("day").alias("valid_from"),
        F.lead("day").over(employee_window).alias("valid_to"),
    ).withColumn("is_current", F.isnull("valid_to"))
