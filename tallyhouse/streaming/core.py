"""Shared streaming utilities: deduplication and exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import month_key
from tallyhouse.operators.cleanse import RECEIVED_AT, content_columns
from tallyhouse.operators.joins import BROADCAST_ROWS
from tallyhouse.runtime import empty_frame, materialize, scratch_scope
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

MAX_DELTAS = 32
"""Number of batches a partition can accumulate before it is compacted."""

_EXACT_JSON = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. Spark replays a batch after a failure, so tables record the last batch applied.

    Attributes:
        stream: The query ID that Spark stores in the checkpoint. It is stable across restarts.
    """

    rows: DataFrame
    stream: str
    number: int

    @property
    def mark(self) -> dict[str, int]:
        """The commit marker that a table records as ``applied`` when this batch is written."""
        return {self.stream: self.number}

    def is_in(self, table: Table) -> bool:
        return table.has_applied(self.stream, self.number)

    def add_to(
        self,
        table: Table,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``rows`` idempotently, first applying ``compact``, if given, to partitions with too many deltas."""
        if self.is_in(table):
            return
        partitions_to_compact = {
            name
            for name, folders in table.version().folders.items()
            if len(folders) >= MAX_DELTAS
        }
        if partitions_to_compact and compact:
            table.rewrite(
                compact(table.read(partitions_to_compact)),
                partitions=partitions_to_compact,
            )
        table.append(rows, applied=self.mark)


def start(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[MicroBatch], None],
    **trigger,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch of ``stream``, resuming from ``checkpoint``.

    Args:
        trigger: Arguments for ``DataStreamWriter.trigger``, such as ``availableNow=True``. Every streaming job
            forwards its ``**options`` here.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rebind the batch to the caller's session, since the query's cloned session may have different settings.
        batch_df = empty_frame(spark, batch_df.schema).union(batch_df)
        with scratch_scope():
            write_batch(
                MicroBatch(
                    batch_df,
                    f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}",
                    batch_id,
                )
            )

    writer = stream.writeStream.foreachBatch(process_batch)
    return (writer.trigger(**trigger) if trigger else writer).start(
        checkpointLocation=str(checkpoint)
    )


def with_deduplication(
    write_batch: Callable[[MicroBatch], None],
    warehouse: Warehouse,
    name: str,
    business_date: Column,
) -> Callable[[MicroBatch], None]:
    """Wrap ``write_batch`` to deduplicate rows across batches, keeping the first occurrence and its ``received_at``.

    There is no watermark: duplicates are dropped and late rows accepted regardless of delay. The only state per row is
    its SHA-256 digest, stored in ``seen_<name>``. Duplicates share a date, so that table is partitioned by month and a
    batch reads only its own months. It is written last, so a replayed batch identifies the same rows as new.
    """
    seen_table = warehouse.table(f"seen_{name}", month=F.col("_month"))

    def write_deduplicated(batch: MicroBatch) -> None:
        if batch.is_in(seen_table):
            return
        content_cols = content_columns(batch.rows)
        digest = F.unhex(F.sha2(F.to_json(F.struct(*content_cols), _EXACT_JSON), 256))
        distinct_df = batch.rows.groupBy(*content_cols).agg(
            F.min_by(RECEIVED_AT, "row_no").alias(RECEIVED_AT)
        )
        new_df = _unseen(
            materialize(
                distinct_df.withColumns(
                    {"_digest": digest, "_month": month_key(business_date)}
                )
            ),
            seen_table,
        )
        write_batch(replace(batch, rows=new_df.drop("_digest", "_month")))
        batch.add_to(
            seen_table,
            new_df.select("_month", "_digest"),
            compact=lambda digests: digests,
        )

    return write_deduplicated


def _unseen(distinct_df: DataFrame, seen_table: Table) -> DataFrame:
    if not seen_table.exists():
        return distinct_df
    rows_per_month = dict(distinct_df.groupBy(seen_table.partition).count().collect())
    seen_digests = seen_table.read(set(map(str, rows_per_month))).select("_digest")
    # For small batches, prefilter the stored digests with a broadcast semi join to avoid shuffling them all.
    if sum(rows_per_month.values()) <= BROADCAST_ROWS:
        seen_digests = seen_digests.join(
            F.broadcast(distinct_df.select("_digest")), "_digest", "left_semi"
        )
    return materialize(distinct_df.join(seen_digests, "_digest", "left_anti"))
