"""The model job: build a star schema of five dimensions and two facts from three staging tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, HR, INVENTORY, SALES, Feed
from tallyhouse.functions.sums import total
from tallyhouse.operators import dimensions, facts
from tallyhouse.operators.cleanse import distinct_keys, normalize_feed, union_all
from tallyhouse.plans.control import RunControl, compute_fingerprint
from tallyhouse.runtime import (
    run_concurrently,
    materialize,
    materialized,
    scratch_scope,
)
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse

StagedTables = Mapping[str, DataFrame]
"""Staged DataFrames keyed by feed name."""


@dataclass(frozen=True)
class StarTable:
    """A warehouse table definition: its operator, input feeds and reconciliation column.

    Attributes:
        members_only: Whether :func:`~tallyhouse.operators.dimensions.sales_members` is the only sales data it needs.
    """

    name: str
    operator: Callable[..., DataFrame]
    feeds: tuple[Feed, ...]
    control_column: str | None = None
    members_only: bool = False

    @property
    def is_fact(self) -> bool:
        return self.name.startswith("fact_")

    def rows(self, staged: StagedTables) -> DataFrame:
        return self.operator(*[staged[feed.name] for feed in self.feeds])


STAR = (
    StarTable("dim_date", dimensions.dim_date, (SALES,), members_only=True),
    StarTable(
        "dim_product", dimensions.dim_product, (SALES, INVENTORY), members_only=True
    ),
    StarTable("dim_customer", dimensions.dim_customer, (SALES,), "monetary"),
    StarTable("dim_store", dimensions.dim_store, (SALES,), members_only=True),
    StarTable("dim_employee", dimensions.dim_employee, (HR,), "salary"),
    StarTable("fact_sales", facts.fact_sales, (SALES,), "sales_amount"),
    StarTable(
        "fact_inventory_snapshot",
        facts.fact_inventory_snapshot,
        (INVENTORY,),
        "total_value",
    ),
)


def build_star(
    staging: Staging, warehouse: Warehouse, control: RunControl = RunControl()
) -> dict[str, int]:
    """Rebuild the seven warehouse tables from staging and return their row counts.

    Nothing is written unless all three staging tables load.
    """
    input_fingerprints = {
        table.name: compute_fingerprint(*map(staging.table, table.feeds))
        for table in STAR
    }
    staged_dfs = run_concurrently(
        staging.spark, [partial(staging.read, feed) for feed in FEEDS]
    )
    return store_star(
        {feed.name: df for feed, df in zip(FEEDS, staged_dfs)},
        warehouse,
        control,
        input_fingerprints,
    )


def store_star(
    staged: StagedTables,
    warehouse: Warehouse,
    control: RunControl = RunControl(),
    input_fingerprints: Mapping[str, str | None] | None = None,
    tables: Sequence[StarTable] = STAR,
) -> dict[str, int]:
    """Build the seven tables concurrently from staged data and overwrite each in the warehouse.

    Sales are scanned at most three times: for the fact, for the customer dimension, and once for the other dimensions.

    Args:
        input_fingerprints: The fingerprint of each table's inputs, keyed by table name. Used to resume a run.
        tables: The definitions of the seven tables.
    """
    exit_stack, members_lock = ExitStack(), Lock()

    @cache
    def get_sales_members() -> DataFrame:
        return exit_stack.enter_context(
            materialized(dimensions.sales_members(staged[SALES.name]))
        )

    def get_inputs(definition: StarTable) -> StagedTables:
        if not definition.members_only:
            return staged
        with members_lock:
            return {**staged, SALES.name: get_sales_members()}

    def write_table(definition: StarTable) -> int:
        open_table = (
            warehouse.monthly_fact
            if definition.is_fact and warehouse.facts_by_month
            else warehouse.table
        )
        table = open_table(definition.name)
        fingerprint = (input_fingerprints or {}).get(definition.name)
        if control.should_build(table, fingerprint):
            with scratch_scope():
                table.replace(
                    definition.rows(get_inputs(definition)), built_from=fingerprint
                )
        return table.version().rows_written

    with exit_stack:
        row_counts = run_concurrently(
            warehouse.spark, [partial(write_table, definition) for definition in tables]
        )
    return {definition.name: count for definition, count in zip(tables, row_counts)}


def star_keys(staged: StagedTables) -> dict[str, DataFrame]:
    """Build key-only versions of the seven tables, with fact rows counted per key, for key validation.

    Each staging table is scanned once, and customer scoring is skipped.
    """

    def count_by_key(
        feed: Feed, source_columns: Mapping[str, tuple[str, ...]]
    ) -> DataFrame:
        df = staged[feed.name].withColumn(
            feed.date_column, F.col(feed.date_column).cast("date")
        )
        df = df.withColumn("counted_key", F.explode(F.lit(list(source_columns))))
        group_cols = [
            F.when(df.counted_key == key, F.col(name)).alias(name)
            for key in source_columns
            for name in source_columns[key]
        ]
        return normalize_feed(
            materialize(
                df.groupBy("counted_key", *group_cols).agg(F.count("*").alias("uses"))
            ),
            feed,
        )

    id_columns = {
        f"{entity}_key": (f"{entity}_id",)
        for entity in ("product", "customer", "store")
    }
    sales_df = count_by_key(
        SALES, {"date_id": ("sale_date",), "employee_key": (), **id_columns}
    )
    inventory_df = count_by_key(
        INVENTORY,
        {"date_id": ("snapshot_date",), "product_key": ("product_code", "category_id")},
    )
    dimension_keys = {
        "customer": distinct_keys(sales_df, "customer_id"),
        "employee": materialize(distinct_keys(staged[HR.name], "employee_id")),
    }
    star = {
        f"dim_{entity}": dimensions.with_unknown_member(
            keys_df.toDF(f"{entity}_key"), f"{entity}_key"
        )
        for entity, keys_df in dimension_keys.items()
    }
    key_counts = {SALES.name: sales_df, INVENTORY.name: inventory_df}
    for table in STAR:
        if table.is_fact:
            star[table.name] = table.operator(
                key_counts[table.feeds[0].name], "counted_key", "uses"
            )
        elif table.name not in star:
            star[table.name] = table.rows(key_counts)
    return star


def star_summary(warehouse: Warehouse) -> DataFrame:
    """Return the row count, undated fact row count and control total of each warehouse table."""

    def summarize_table(definition: StarTable) -> DataFrame:
        control_total = (
            total(definition.control_column)
            if definition.control_column
            else F.lit(None)
        )
        return warehouse.read(definition.name).agg(
            F.lit(definition.name).alias("table_name"),
            F.count("*").alias("row_count"),
            (F.count_if(F.isnull("date_id")) if definition.is_fact else F.lit(0))
            .cast("long")
            .alias("undated_rows"),
            control_total.cast("double").alias("control_total"),
        )

    return union_all(map(summarize_table, STAR))
