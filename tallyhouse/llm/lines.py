"""Cross-document line deduplication using a log-structured merge (LSM) index of line hashes.

Only DataFrame and SQL functions are used.
"""

from __future__ import annotations

import json
import string
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import count, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    join_lookup,
    evaluate_once,
    freeing_shuffles,
    compute_id_boundaries,
    store,
    sanitize_text,
    workspace,
)
from tallyhouse.runtime import scratch_folder
from tallyhouse.sources.files import HadoopFileSystem, new_folder

MIN_KEY_LENGTH = 10
BATCHES = 4
FAN_OUT = 3


class LineIndex:
    """An LSM index that maps each line hash to its owning document, stored as levels of sorted runs.

    Each batch adds one run to level 0. When a level reaches ``fan_out`` runs, they are compacted into one run at the
    next level, so a batch is checked against a logarithmic number of runs. All runs use the same bucketing and sort
    order, so they can be joined and compacted without being shuffled. Runs are immutable and become visible once
    committed to a manifest. Concurrent writers are not supported.

    Args:
        path: The index directory. Reopen the same path later to add new batches.
        buckets: The number of files per run for a new index. Defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        fan_out: int = FAN_OUT,
    ):
        if fan_out < 2:
            raise ValueError("A compaction merges at least two runs")
        self._spark = spark
        self._folder = str(path).rstrip("/")
        self._fan_out = fan_out
        self._files = HadoopFileSystem(spark)
        manifest = self._files.last_match(f"{self._folder}/manifest-*.json")
        state = (
            json.loads(self._files.read_text(f"{self._folder}/{manifest}"))
            if manifest
            else {}
        )
        self._version: int = state.get("version", 0)
        self._buckets: int = state.get(
            "buckets", buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.levels: dict[str, int] = state.get("levels", {})
        self._written: set[str] = set()

    def admit(self, lines: DataFrame) -> DataFrame:
        """Index a batch of (``line_hash``, ``doc_id``) rows and return those whose line another document owns.

        A new hash is assigned to the smallest id that contains it in the batch. This is idempotent: replaying a
        batch, for example after a crash, returns the same result.
        """
        self._compact()
        new_entries = lines.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
        runs = [self._read(run) for run in self.levels]
        for run in runs:
            new_entries = new_entries.join(run.hint("merge"), "line_hash", "left_anti")
        new_run = self._write(new_entries)
        self._publish(self.levels | {new_run: 0})

        # The id filter prunes runs from earlier batches. Including the id in the join key avoids skew on common lines.
        min_id, max_id = lines.agg(F.min("doc_id"), F.max("doc_id")).first()
        owners = _union([*runs, self._read(new_run)]).filter(
            F.col("doc_id").between(min_id, max_id)
        )
        return lines.join(owners.hint("merge"), ["line_hash", "doc_id"], "left_anti")

    def free_unused_runs(self) -> None:
        """Delete unreferenced runs written by this instance. Materialize the results of :meth:`admit` first."""
        for run in self._written - self.levels.keys():
            self._files.delete_own(f"{self._folder}/{run}")
            self._written.remove(run)

    def clear(self) -> None:
        """Reset the index by committing a manifest with no runs."""
        self._publish({})

    def _compact(self) -> None:
        for level in count():
            runs = [run for run, run_level in self.levels.items() if run_level == level]
            if len(runs) < self._fan_out:
                return
            merged_run = self._write(_union([self._read(run) for run in runs]))
            self._publish(
                {run: self.levels[run] for run in self.levels if run not in runs}
                | {merged_run: level + 1}
            )

    def _publish(self, levels: dict[str, int]) -> None:
        version = self._version + 1
        manifest = json.dumps(
            {"version": version, "buckets": self._buckets, "levels": levels}
        )
        self._files.publish_text(
            f"{self._folder}/manifest-{version:010}.json", manifest
        )
        self._version, self.levels = version, levels

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for an external table that is dropped on exit. Spark tracks bucketing only in its catalog."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, entries: DataFrame) -> str:
        writer = entries.repartition(self._buckets, "line_hash").write.bucketBy(
            self._buckets, "line_hash"
        )
        with new_folder(
            self._folder, "run"
        ) as run, self._table_name() as name, freeing_shuffles(self._spark):
            writer.sortBy("line_hash").saveAsTable(
                name, "parquet", path=f"{self._folder}/{run}"
            )
        self._written.add(run)
        return run

    def _read(self, run: str) -> DataFrame:
        location = f"{self._folder}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} (line_hash binary, doc_id bigint) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(name)


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and key hash (first 128 bits of SHA-256) of each line whose key meets ``min_length``."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text"
    )
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split(sanitize_text(), "\n")).alias("line_no", "line"),
    )
    trimmed = F.btrim("line", F.lit(string.whitespace))
    # Lowercase only A-Z. On ASCII text, lower() is equivalent and much faster.
    ascii_lower = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    dedup_key = F.when(
        F.octet_length("line") == F.length("line"), F.lower(trimmed)
    ).otherwise(ascii_lower)
    line_hash = F.unhex(F.substring(F.sha2(dedup_key, 256), 1, 32)).alias("line_hash")
    return lines.filter(F.length(trimmed) >= min_length).select(
        "doc_id", "text_hash", "line_no", line_hash
    )


def _remove_matched_lines(match: Column) -> Column:
    dropped_line_nos = match["line_nos"]
    text = sanitize_text()
    n_lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_line_nos
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduped_text = F.when(dropped_line_nos.isNull(), text).otherwise(
        evaluate_once(F.split(text, "\n"), rebuild_text)
    )
    n_dropped = F.coalesce(F.array_size(dropped_line_nos), F.lit(0))
    return F.struct(deduped_text, n_lines, n_dropped).cast(
        "struct<text: string, n_lines: bigint, n_dropped: bigint>"
    )


def deduplicate_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_length: int = MIN_KEY_LENGTH,
    batches: int = BATCHES,
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines whose keys are shorter
    than ``min_length`` code points are always retained. Documents are indexed in ``batches`` ascending id ranges, so
    each key is owned by the smallest id that contains it, regardless of the batch count. The owning document retains
    every occurrence of the line.

    Null text counts as one empty line and is returned as an empty string. Rows with the same id are treated as one
    document, and all are returned. Rows with a null id are neither indexed nor deduplicated. Runtime is linear in text
    length, and empty input produces empty output. Other columns are preserved unless an output column has the same name.

    Args:
        index: An index of previously ingested lines, which keep their existing owners. Defaults to a temporary index.
    """
    is_temporary = index is None
    index = index or LineIndex(
        docs.sparkSession, scratch_folder(docs.sparkSession, "lines")
    )
    doc_id = F.col("doc_id")
    with workspace() as store_temp:
        lines = store_temp(_hashed_lines(docs, min_length))
        boundaries = compute_id_boundaries(lines, batches)
        duplicate_dfs = [
            index.admit(
                lines.filter(
                    doc_id >= start if stop is None else doc_id.between(start, stop - 1)
                )
            )
            for start, stop in zip_longest(boundaries, boundaries[1:])
        ]
        duplicates_by_text = _union(duplicate_dfs or [lines]).groupBy(
            "doc_id", "text_hash"
        )
        lines_to_drop = store(
            duplicates_by_text.agg(F.collect_set("line_no").alias("line_nos"))
        )
    if is_temporary:
        index.clear()
    index.free_unused_runs()
    return join_lookup(
        docs,
        lines_to_drop,
        {"doc_id": doc_id, "text_hash": F.xxhash64("text")},
        _remove_matched_lines,
    )
