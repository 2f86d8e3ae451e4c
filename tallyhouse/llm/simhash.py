"""Near-duplicate detection using SimHash fingerprints and pivot-based candidate filtering.

Each fingerprint gets a vector of Hamming distances to fixed reference fingerprints, the pivots. By the triangle
inequality, the largest element-wise difference between two vectors is a lower bound on the distance between their
fingerprints. Pairs whose bound exceeds the radius are pruned, and only the remaining candidates are compared exactly.

A single distance table for the corpus would take quadratic time, so tables are built per *bucket*. If the bits are
split into ``radius + 1`` bands, any pair within the radius matches on at least one band and shares the bucket for that
band and value. Oversized buckets are split recursively on their remaining bits until all fit. No matches are lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.duplex import read_ahead_udf
from tallyhouse.functions.columns import quoted
from tallyhouse.llm.frames import (
    Store,
    join_lookup,
    salt_hot_keys,
    store,
    unique_column_name,
    use_small_batches,
    workspace,
)
from tallyhouse.llm.graph import find_connected_components, union_edges
from tallyhouse.operators.joins import counted_hot_keys
from tallyhouse.operators.ranking import top_n_per_group

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
NUM_PIVOTS = 32
MAX_BUCKET_ROWS = 1024

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_BUCKET_KEYS = ["mask", "bits"]


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Text shorter than a shingle forms one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(words) - width + 1).view("<i8")[0])


def compute_pivot_distances(
    fingerprints: np.ndarray, num_pivots: int = NUM_PIVOTS
) -> np.ndarray:
    """Return one row per fingerprint with its Hamming distances to ``num_pivots`` fixed random pivots."""
    pivots = np.random.default_rng(_SEED).integers(0, 2**64, num_pivots, np.uint64)
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).view(
        np.int8
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray,
    bucket_ids: np.ndarray,
    radius: int,
    num_pivots: int = NUM_PIVOTS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all same-bucket pairs within ``radius``, in batches no larger than the input.

    Rows are sorted by bucket and distance to the first pivot. Each row is compared with later rows at increasing
    offsets until the sort key alone rules out the rest.
    """
    distances = compute_pivot_distances(fingerprints, num_pivots)
    sort_keys = bucket_ids * 256 + distances[:, 0]
    order = sort_keys.argsort()
    distances = distances[order]
    sort_keys = np.append(sort_keys[order], 2**62)
    unsigned = fingerprints.view(np.uint64)[order]
    rows = np.arange(len(order))
    for offset in count(1):
        rows = rows[sort_keys[rows + offset] - sort_keys[rows] <= radius]
        if not len(rows):
            return
        candidates = rows[
            np.abs(
                distances.take(rows, axis=0) - distances.take(rows + offset, axis=0)
            ).max(axis=1)
            <= radius
        ]
        matches = candidates[
            np.bitwise_count(unsigned[candidates] ^ unsigned[candidates + offset])
            <= radius
        ]
        yield order[matches], order[matches + offset]


def _refine_masks(mask: int, num_bands: int) -> list[int]:
    """Split the bits outside ``mask`` into ``num_bands`` bands and return ``mask`` extended with each band."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(free_bits[band::num_bands]) for band in range(num_bands)]


def _split_buckets(members: DataFrame, radius: int) -> DataFrame:
    """Replicate each bucket member to the ``radius + 1`` sub-buckets that may contain its near duplicates."""

    @read_ahead_udf("array<bigint>")
    def get_child_masks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for masks in batches:
            unique_masks, inverse_indices = np.unique(
                masks.to_numpy().view(np.uint64), return_inverse=True
            )
            child_masks = np.array(
                [_refine_masks(mask, radius + 1) for mask in unique_masks.tolist()],
                np.uint64,
            )
            yield pa.array(list(child_masks.view(np.int64))).take(inverse_indices)

    exploded = members.select(
        "fingerprint", "node", F.explode_outer(get_child_masks("mask")).alias("mask")
    )
    return exploded.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _assign_buckets(
    nodes: DataFrame, radius: int, cell_rows: int, materialize: Store
) -> DataFrame:
    """Assign distinct fingerprints to buckets of at most ``cell_rows`` so every pair within ``radius`` shares one."""
    assigned = []
    pending = nodes.withColumn("mask", F.lit(0).cast("bigint"))
    while True:
        members = materialize(_split_buckets(pending, radius))
        oversized = materialize(
            members.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > cell_rows)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned, members)
        assigned.append(members.join(oversized, _BUCKET_KEYS, "left_anti"))
        pending = members.join(oversized, _BUCKET_KEYS, "left_semi")


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign bucket-sorted batches on bucket boundaries and yield each with its batch-local bucket ids."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        masks, bits = (rows[name].to_numpy() for name in _BUCKET_KEYS)
        bucket_ids = np.append(
            0, ((masks[1:] != masks[:-1]) | (bits[1:] != bits[:-1])).cumsum()
        )
        last_bucket_start = bucket_ids.searchsorted(bucket_ids[-1])
        yield rows[:last_bucket_start], bucket_ids[:last_bucket_start]
        remainder = [rows[last_bucket_start:]]
    for rows in remainder:
        yield rows, np.zeros(len(rows), np.int64)


def _build_spanning_edges(
    buckets: DataFrame, radius: int, num_pivots: int
) -> DataFrame:
    """Build spanning edges that preserve the connectivity of all pairs within ``radius``, with fewer edges than rows."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bucket_ids in _rebatch_by_bucket(batches):
            nodes, node_indices = np.unique(
                rows["node"].to_numpy(), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for left, right in find_pairs_within_radius(
                rows["fingerprint"].to_numpy(), bucket_ids, radius, num_pivots
            ):
                union_edges(roots, node_indices[left], node_indices[right])
            is_non_root = nodes[roots] != nodes
            yield pa.record_batch(
                {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
            )

    return (
        buckets.repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
        .mapInArrow(build_edges, "node bigint, other bigint")
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_pivots: int = NUM_PIVOTS,
    cell_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    The input must be materialized and have ``doc_id`` and ``fingerprint`` columns. ``num_pivots`` and ``cell_rows``
    affect only performance, not the result.
    """
    if not 0 <= max_distance < 64 or cell_rows < 2**max_distance:
        raise ValueError(
            "The distance must be from 0 to 63, and a cell must have room for 2^distance fingerprints"
        )
    with workspace() as materialize:
        # Deduplicate identical fingerprints into a single node, identified by their smallest doc_id.
        node_id = F.min("doc_id").cast("bigint").alias("node")
        row_count = F.count("*").alias("copies")
        counts = materialize(
            fingerprints.groupBy("fingerprint").agg(node_id, row_count)
        )
        nodes = counts.drop("copies").dropna()
        hot_keys = counted_hot_keys(counts, "fingerprint", "copies")
        edges = _build_spanning_edges(
            _assign_buckets(nodes, max_distance, cell_rows, materialize),
            max_distance,
            num_pivots,
        )
        node_roots = nodes.join(
            find_connected_components(edges, materialize), "node", "left"
        )
        components = store(
            node_roots.select(
                "fingerprint", F.coalesce("root", "node").alias("component_id")
            )
        )
    components, join_keys = salt_hot_keys(
        fingerprints, components, "fingerprint", F.col("fingerprint"), hot_keys
    )
    return join_lookup(
        fingerprints,
        components,
        join_keys,
        lambda match: F.struct(match["component_id"].alias("component_id")),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the smallest id in its group.

    Fingerprints match if at most ``max_distance`` bits differ, and grouping is transitive. Null and blank texts have
    fingerprint 0 and match like any other. Duplicate rows are preserved. Rows with a null id add no edges: they take
    the component of an identical fingerprint, or null if there is none. Other columns are ignored, and empty input
    gives empty output.

    Args:
        cell_rows: Maximum fingerprints per bucket. Larger buckets mean less shuffling but more comparisons. At
            distance 4, each fingerprint is replicated to 5 buckets for up to ``2^12 * cell_rows`` documents, and to
            25 buckets for up to ``2^22 * cell_rows``.
    """
    use_small_batches(docs.sparkSession)

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text or b"", shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    fingerprints = store(
        docs.select(
            "doc_id",
            compute_fingerprints(F.col("text").cast("binary")).alias("fingerprint"),
        )
    )
    return group_fingerprints(fingerprints, max_distance, cell_rows=cell_rows)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_duplicate_groups` group, preserving all columns.

    Rows with a null id are dropped. If several rows share an id, only the one whose text sorts first is kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_docs = docs.join(
        groups.filter("doc_id = component_id").select("doc_id").hint("merge"),
        "doc_id",
        "left_semi",
    )
    rank_col = unique_column_name(docs, "place")
    return top_n_per_group(
        canonical_docs, ["doc_id"], [F.col("text")], 1, rank_col
    ).select(*map(quoted, docs.columns))
