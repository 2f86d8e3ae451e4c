"""Data quality gate that runs before loading. A delivery is the rows of one feed with the same arrival time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import Feed
from tallyhouse.operators.cleanse import (
    RECEIVED_AT,
    deduplicate_rows,
    normalize_feed,
    union_all,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.quality import count_delivery_errors
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.staging import Staging

MAX_INVALID_PERCENT = 5


def ingest_with_quality_gate(
    extracts: Sequence[tuple[Feed, DataFrame]],
    staging: Staging,
    max_invalid_percent: float = MAX_INVALID_PERCENT,
) -> DataFrame:
    """Stage deliveries from raw extracts, quarantining any whose share of invalid rows exceeds the threshold.

    A rejected delivery is quarantined in full and unmodified. All tables are overwritten, so reruns are idempotent.

    Returns:
        The stored validation results: each delivery's error counts and whether it was quarantined (``held``).
    """
    results_table = staging.quarantine("verdicts")
    error_counts = union_all(count_delivery_errors(raw, feed) for feed, raw in extracts)
    results_table.replace(
        error_counts.withColumn(
            "held",
            F.col("faulty_rows") * 100 > F.col("row_count") * max_invalid_percent,
        )
    )

    def route_deliveries(feed: Feed, raw: DataFrame) -> None:
        rejected = (
            results_table.read()
            .filter(F.col("held") & (F.col("feed") == feed.name))
            .select(RECEIVED_AT)
        )
        staging.quarantine(feed.name).replace(
            join_lookup(raw, rejected, RECEIVED_AT, "left_semi").to(raw.schema)
        )
        staging.write(
            feed,
            deduplicate_rows(
                normalize_feed(
                    join_lookup(raw, rejected, RECEIVED_AT, "left_anti"), feed
                )
            ),
        )

    run_concurrently(
        staging.spark, [partial(route_deliveries, *extract) for extract in extracts]
    )
    return results_table.read()
