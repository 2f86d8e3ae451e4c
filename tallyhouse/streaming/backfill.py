"""Replays a stored backlog through a streaming job in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.deliveries import compute_delivery_boundaries, delivery_number
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.streaming.landing import ParquetLandingZone

_MIN_ROWS_PER_FILE = 10_000


class Backfill:
    """Splits backlogs into consecutive deliveries and moves them into landing zones, one per micro-batch.

    Args:
        backlogs: DataFrames by name. The first column of each defines arrival order. Rows are copied unchanged.
        base_dir: An unused directory, in which one landing zone is created per backlog.
    """

    def __init__(
        self, backlogs: Mapping[str, DataFrame], base_dir: str, deliveries: int
    ):
        spark = next(iter(backlogs.values())).sparkSession
        self.landings = {
            name: ParquetLandingZone(spark, f"{base_dir}/landing/{name}")
            for name in backlogs
        }
        self._files = HadoopFileSystem(spark)
        self._waiting = f"{base_dir}/waiting"
        self._cores = spark.sparkContext.defaultParallelism
        run_concurrently(
            spark,
            [partial(self._cut, name, df, deliveries) for name, df in backlogs.items()],
        )

    def _cut(self, name: str, df: DataFrame, deliveries: int) -> None:
        """Write a backlog partitioned by delivery, with enough files per delivery to use every core."""
        row_count = df.count()
        pending_dir = f"{self._waiting}/{name}"
        if row_count:
            order_column = df.columns[0]
            numbered_df = df.withColumn(
                "delivery",
                delivery_number(
                    order_column,
                    compute_delivery_boundaries(df, order_column, deliveries),
                ),
            )
            rows_per_file = max(
                row_count // (deliveries * self._cores), _MIN_ROWS_PER_FILE
            )
            numbered_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
                "delivery"
            ).parquet(pending_dir)
        else:
            # Write one delivery even for an empty backlog, so the job still creates its tables.
            df.write.parquet(f"{pending_dir}/delivery=0")
        self._files.make_folder(self.landings[name].folder)

    def release(self, delivery: int) -> None:
        """Move one delivery of each backlog into its landing zone. A delivery's files become visible together."""
        for name, landing_zone in self.landings.items():
            source_dir = f"{self._waiting}/{name}/delivery={delivery}"
            if self._files.exists(source_dir):
                self._files.move(
                    source_dir, f"{landing_zone.folder}/delivery-{delivery:05d}"
                )

    def run(
        self, start_query: Callable[[], StreamingQuery], deliveries: Sequence[int]
    ) -> None:
        """Start or resume a streaming query, process the given deliveries sequentially, then stop it."""
        self.release(deliveries[0])
        query = start_query()
        try:
            query.processAllAvailable()
            for delivery in deliveries[1:]:
                self.release(delivery)
                # Wait twice: a file listing that started before the release can make the first call return early.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
