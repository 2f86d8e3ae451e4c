"""Incrementally merge corrections into the fact tables and refresh their monthly aggregates.

Fact tables are partitioned by month. A merge rewrites only the affected partitions and publishes them
atomically. Each row tracks its source row, so the result does not depend on how deliveries are ordered
or batched, and applying a delivery is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import SALES
from tallyhouse.functions.dates import month_key
from tallyhouse.functions.keys import product_number
from tallyhouse.operators.cleanse import latest_per_key, union_all
from tallyhouse.operators.facts import (
    fact_inventory_snapshot,
    fact_sales,
    with_business_date,
)
from tallyhouse.operators.features import aggregate_monthly
from tallyhouse.operators.joins import join_lookup, sketch_hot_keys
from tallyhouse.runtime import run_concurrently, materialized
from tallyhouse.sources.tables import UNPARTITIONED, Table
from tallyhouse.sources.warehouse import Warehouse


def _quarantine(table: Table, rows: DataFrame, delivery_id: str) -> None:
    if not table.has_applied(delivery_id):
        table.append(
            rows.withColumn("delivery", F.lit(delivery_id)), applied={delivery_id: 0}
        )


class SalesFact:
    """Upserts corrections into the sales fact by ``sale_id``, keeping the delivered row with the highest ``row_no``.

    The table has two more columns than a rebuilt fact: ``change`` ('kept', 'updated' or 'inserted',
    relative to the history) and the source row's ``delivered_row_no``.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.monthly_fact("fact_sales")
        self.quarantine = warehouse.table("quarantine_sales")

    def load_history(self, staged_sales: DataFrame) -> None:
        """Overwrite the fact table with the staged history."""
        self.table.replace(fact_sales(staged_sales))

    def read(self, months: set[str] | None = None) -> DataFrame:
        """Read the fact table, filling in defaults for the two tracking columns that historical rows do not store."""
        fact_df = self.table.read(months)
        tracking_cols = {
            "change": F.lit(None).cast("string"),
            "delivered_row_no": F.lit(None).cast("long"),
        }
        missing_cols = {
            name: default
            for name, default in tracking_cols.items()
            if name not in fact_df.columns
        }
        return fact_df.withColumns(missing_cols).fillna({"change": "kept"})

    def apply(self, delivery_df: DataFrame, delivery_id: str) -> None:
        """Upsert the delivered sales, matching across all partitions. Rows with a null ``sale_id`` are quarantined."""
        run_concurrently(
            delivery_df.sparkSession,
            [
                lambda: _quarantine(
                    self.quarantine, delivery_df.filter("sale_id IS NULL"), delivery_id
                ),
                lambda: self._upsert(
                    delivery_df.filter("sale_id IS NOT NULL"), delivery_id
                ),
            ],
        )

    def _upsert(self, delivery_df: DataFrame, delivery_id: str) -> None:
        if self.table.has_applied(delivery_id):
            return
        fact_rows = fact_sales(delivery_df, F.col("row_no").alias("delivered_row_no"))
        get_hot_keys = cache(lambda: sketch_hot_keys(self.table.read(), "sale_id"))
        with (
            materialized(
                latest_per_key(fact_rows, ["sale_id"], ["delivered_row_no"])
            ) as updates,
            materialized(self._stored_matches(updates, get_hot_keys)) as matches,
        ):
            self._rewrite_months(updates, matches, get_hot_keys, delivery_id)

    def _stored_matches(
        self, updates: DataFrame, get_hot_keys: Callable[[], list]
    ) -> DataFrame:
        """Return each already stored ``sale_id`` in ``updates``, its ``months`` and whether the update ``is_newer``.

        A correction can target any month, so this scans the whole fact table, pruned to four narrow columns.
        """
        update_keys = updates.select(
            "sale_id", F.col("delivered_row_no").alias("offered_row_no")
        )
        return (
            join_lookup(self.read(), update_keys, "sale_id", hot_keys=get_hot_keys)
            .groupBy("sale_id")
            .agg(
                F.expr("count_if(delivered_row_no >= offered_row_no) = 0").alias(
                    "is_newer"
                ),
                F.bool_or(F.col("change") != "inserted").alias("in_history"),
                F.collect_set(self.table.partition).alias("months"),
            )
        )

    def _rewrite_months(
        self,
        updates: DataFrame,
        matches: DataFrame,
        get_hot_keys: Callable[[], list],
        delivery_id: str,
    ) -> None:
        """Rewrite the month partitions that contain a superseded sale or receive an incoming one."""
        superseded = matches.filter("is_newer")
        incoming = (
            join_lookup(
                updates, matches.drop("months"), "sale_id", "left", hot_keys=lambda: []
            )
            .filter("is_newer IS NOT false")
            .withColumn(
                "change", F.when(F.col("in_history"), "updated").otherwise("inserted")
            )
        )
        old_months = superseded.select(F.explode("months"))
        new_months = incoming.select(self.table.partition)
        months = {
            str(month) for (month,) in old_months.union(new_months).distinct().collect()
        }

        unchanged = join_lookup(
            self.read(months),
            superseded.select("sale_id"),
            "sale_id",
            "left_anti",
            get_hot_keys,
        )
        merged = unchanged.unionByName(incoming.select(*unchanged.columns))
        self.table.rewrite(merged, partitions=months, applied={delivery_id: 0})


class MonthlySales:
    """Maintains monthly features of the sales fact. ``refreshed`` flags months recomputed since the initial build."""

    _SOURCE = "fact_sales"

    def __init__(self, warehouse: Warehouse):
        self.fact = warehouse.table(self._SOURCE)
        self.table = warehouse.table("monthly_sales")

    def refresh(self) -> None:
        """Recompute the months that changed in the fact table since the last refresh, or all months on the first run.

        Months with no remaining sales are dropped. Unchanged partitions are not read.
        """
        applied_version = self.table.version().applied.get(self._SOURCE, 0)
        latest_version = self.fact.version().number
        if applied_version and applied_version == latest_version:
            return
        months = self.fact.changed_months(applied_version, latest_version)
        sales = with_business_date(
            self.fact.read(None if UNPARTITIONED in months else months, latest_version),
            SALES,
        )
        features = aggregate_monthly(sales, SALES).withColumn(
            "refreshed", F.lit(applied_version > 0)
        )
        if applied_version and UNPARTITIONED not in months:
            is_changed_month = month_key("month").isin([int(month) for month in months])
            features = (
                self.table.read()
                .filter(~is_changed_month)
                .unionByName(features.filter(is_changed_month))
            )
        self.table.rewrite(features, applied={self._SOURCE: latest_version})


class InventoryFact:
    """Maintains the inventory fact, keeping the latest snapshot per day, product and warehouse.

    Delivered rows override the history, with ties broken by highest ``row_no``. ``origin`` and ``row_no`` are stored.
    """

    KEY = ("date_id", "product_key", "warehouse_key")

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.monthly_fact("fact_inventory_daily")
        self.quarantine = warehouse.table("quarantine_inventory")

    def load_history(self, staged_inventory: DataFrame) -> None:
        """Merge the staged history with lower precedence than any delivered row."""
        self._merge(staged_inventory, "history", origin="staged")

    def apply(self, delivery_df: DataFrame, delivery_id: str) -> None:
        """Upsert recounts and late-arriving counts. Quarantine rows missing a date, product number or warehouse."""
        self._merge(delivery_df.drop("received_at"), delivery_id, origin="raw")

    def _merge(self, inventory: DataFrame, delivery_id: str, origin: str) -> None:
        has_key = (
            F.isnotnull("snapshot_date")
            & F.isnotnull("warehouse_id")
            & F.isnotnull(product_number("product_code"))
        )
        snapshots = fact_inventory_snapshot(
            inventory.filter(has_key), F.lit(origin).alias("origin"), "row_no"
        )
        run_concurrently(
            inventory.sparkSession,
            [
                lambda: _quarantine(
                    self.quarantine, inventory.filter(~has_key), delivery_id
                ),
                lambda: self._upsert(snapshots, delivery_id),
            ],
        )

    def _upsert(self, snapshots: DataFrame, delivery_id: str) -> None:
        if self.table.has_applied(delivery_id):
            return
        months = self.table.partitions_of(snapshots) if self.table.exists() else set()
        candidates = (
            union_all([snapshots, self.table.read(months)]) if months else snapshots
        )
        latest_snapshots = latest_per_key(
            candidates, self.KEY, [F.col("origin") == "raw", "row_no"]
        )
        self.table.rewrite(
            latest_snapshots, partitions=months, applied={delivery_id: 0}
        )
