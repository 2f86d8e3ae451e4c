"""Incrementally merge deliveries into dimension tables, with the same result as a full rebuild.

Each dimension keeps the minimal history it needs in a state table. State tables are published
first and every step is idempotent, so a merge interrupted between two tables can be completed by rerunning it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import UNKNOWN_LABEL
from tallyhouse.operators.cleanse import distinct_keys, union_all, find_new_rows
from tallyhouse.operators.dimensions import (
    customer_dimension,
    build_product_dimension,
    product_catalogue,
)
from tallyhouse.operators.rfm import Segmentation, customer_totals, merge_totals
from tallyhouse.operators.workforce import (
    department_history,
    get_latest_daily_assignments,
    get_department_assignments,
)
from tallyhouse.sources.warehouse import Warehouse


class ProductDimension:
    """Maintains ``dim_product`` and a catalogue of all inventory products, used to look up newly sold ones."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("dim_product")
        self.catalogue = warehouse.table("product_catalogue")

    def load_history(self, sales: DataFrame, inventory: DataFrame) -> None:
        """Rebuild the catalogue and the dimension from the staged history."""
        self.catalogue.replace(product_catalogue(inventory))
        self.table.replace(
            build_product_dimension(
                distinct_keys(sales, "product_id"), self.catalogue.read()
            )
        )

    def apply(self, sales: DataFrame, inventory: DataFrame, delivery_id: str) -> None:
        """Add newly sold products and replace placeholders whose code and category are now available."""
        if self.table.has_applied(delivery_id):
            return
        self.catalogue.append(
            product_catalogue(inventory).subtract(self.catalogue.read())
        )
        # The unknown member's code has no trailing digits, so it cannot collide with a real product code.
        members = self.table.read().filter(F.col("product_code") != UNKNOWN_LABEL)
        sold_ids = distinct_keys(
            members.select("product_id").unionByName(sales.select("product_id")),
            "product_id",
        )
        self.table.rewrite(
            build_product_dimension(sold_ids, self.catalogue.read()),
            applied={delivery_id: 0},
        )

    def changes_since(self, version: int) -> DataFrame:
        """Diff ``version`` against the current version, setting each row's ``change`` to kept, added or removed."""
        old_df = self.table.read(version=version)
        new_df = self.table.read()
        combined = union_all(
            [
                old_df.withColumn("was", F.lit(True)),
                new_df.withColumn("was", F.lit(False)),
            ]
        )
        change = (
            F.when(F.bool_and("was"), "removed")
            .when(F.bool_or("was"), "kept")
            .otherwise("added")
        )
        return combined.groupBy(*new_df.columns).agg(change.alias("change"))


class EmployeeHistory:
    """Maintains ``dim_employee_history`` and a daily assignment log, so late reviews can split or merge versions."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("dim_employee_history")
        self.log = warehouse.table("employee_placements")

    def load_history(self, staged_hr: DataFrame) -> None:
        """Rebuild the assignment log and the dimension from the staged reviews."""
        log_version = self.log.replace(
            get_latest_daily_assignments(get_department_assignments(staged_hr))
        )
        self.table.rewrite(
            department_history(self.log.read()),
            applied={self.log.name: log_version.number},
        )

    def apply(self, delivery_df: DataFrame, delivery_id: str) -> None:
        """Rebuild the versions of the employees in a delivery. Delivered reviews take precedence over the history."""
        if not self.log.has_applied(delivery_id):
            self.log.append(
                get_latest_daily_assignments(
                    get_department_assignments(delivery_df, precedence=1)
                ),
                applied={delivery_id: 0},
            )
        applied_version = self.table.version().applied[self.log.name]
        latest_version = self.log.version().number
        if applied_version == latest_version:
            return
        affected_keys = (
            self.log.read_appended(applied_version, latest_version)
            .select("employee_key")
            .distinct()
        )
        rebuilt = department_history(
            self.log.read(version=latest_version).join(
                affected_keys, "employee_key", "left_semi"
            )
        )
        unchanged = self.table.read().join(affected_keys, "employee_key", "left_anti")
        self.table.rewrite(
            unchanged.unionByName(rebuilt), applied={self.log.name: latest_version}
        )


class CustomerDimension:
    """Maintains ``dim_customer``, including ``previous_label``, and running totals per customer.

    ``previous_label`` is the segment from before the current refresh, however many deliveries the refresh spans.

    Args:
        history: The staged sales for the initial load. Deliveries are deduplicated against these
            and against the sales accepted since, so that no sale is counted twice.
    """

    _BASELINE = "baseline version"

    def __init__(self, warehouse: Warehouse, history: DataFrame):
        self.table = warehouse.table("dim_customer")
        self.totals = warehouse.table("customer_totals")
        self.accepted = warehouse.table("accepted_sales")
        self._history = history

    def load_history(self) -> None:
        """Rebuild the customer totals and scores from the history only."""
        accepted_version = self.accepted.replace(self._history.limit(0))
        self.totals.rewrite(
            customer_totals(self._history),
            applied={self.accepted.name: accepted_version.number},
        )
        self._publish(previous=None)

    def apply(self, delivery_df: DataFrame, delivery_id: str) -> None:
        """Add a delivery's new sales to the totals, then rescore all customers with a new anchor date and cutoffs."""
        if not self.accepted.has_applied(delivery_id):
            existing_sales = self._history.unionByName(
                self.accepted.read(), allowMissingColumns=True
            )
            self.accepted.append(
                find_new_rows(delivery_df, existing_sales), applied={delivery_id: 0}
            )
        applied_version = self.totals.version().applied[self.accepted.name]
        latest_version = self.accepted.version().number
        if applied_version < latest_version:
            incremental_totals = customer_totals(
                self.accepted.read_appended(applied_version, latest_version)
            )
            merged_totals = merge_totals(
                self.totals.read().unionByName(incremental_totals)
            )
            self.totals.rewrite(
                merged_totals, applied={self.accepted.name: latest_version}
            )
        if not self.table.has_applied(self.totals.name, self.totals.version().number):
            is_baseline = self.table.has_applied(
                self._BASELINE, self.table.version().number
            )
            baseline_label_col = "segment_label" if is_baseline else "previous_label"
            self._publish(self.table.read().select("customer_key", baseline_label_col))

    def close_refresh(self) -> None:
        """Mark the current segments as the baseline for later deliveries."""
        self.table.append(self.table.read().limit(0), applied=self._new_baseline())

    def _new_baseline(self) -> dict[str, int]:
        return {self._BASELINE: self.table.version().number + 1}

    def _publish(self, previous: DataFrame | None) -> None:
        applied = {self.totals.name: self.totals.version().number}
        customers = customer_dimension(
            Segmentation(self.totals.read(version=applied[self.totals.name]))
        )
        if previous is None:
            customers = customers.withColumn(
                "previous_label", F.lit(None).cast("string")
            )
            applied |= self._new_baseline()
        else:
            customers = customers.join(
                previous.toDF("customer_key", "previous_label"), "customer_key", "left"
            )
        self.table.rewrite(customers, applied=applied)
