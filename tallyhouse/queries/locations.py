"""Create scratch output locations for the built-in queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyhouse.runtime import scratch_folder
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse


def new_staging(spark: SparkSession, **options) -> Staging:
    return Staging(spark, scratch_folder(spark, "staging"), **options)


def new_warehouse(spark: SparkSession, **options) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"), **options)


def new_report_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "reports")
