"""Exact substring deduplication: remove long repeated byte strings from a corpus using sharded suffix arrays.

A *window* is a substring of the minimum match length, and its *anchor* (minimizer) is the smallest hash of its n-grams.
Equal windows have equal anchors, so sharding by anchor never misses a match. Consecutive windows with the same anchor
form a *segment*. A segment with a unique anchor cannot contain a duplicate, so its bytes are never shuffled, and
identical segments are reduced to one representative. To handle skew, segments with a very frequent anchor are
re-segmented with longer anchors, up to the full window, so every shard fits in a task no matter how many documents
share a passage. Within a shard, longer anchors prune more windows before the suffix sort.

Word-level matching works the same way, with words in place of bytes. Positions are always byte offsets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.duplex import with_read_ahead, read_ahead_udf
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    run_starts,
    unpack_binary,
)
from tallyhouse.llm.frames import (
    Store,
    join_lookup,
    store,
    use_small_batches,
    workspace,
)
from tallyhouse.llm.induced_sort import SpillAllocator, sort_suffixes

MIN_BYTES = 400
SHARD_BYTES = 8 << 20
MAX_GROUP_SIZE = 500

_SEGMENTS_SCHEMA = "piece binary, start int, length int, anchor bigint, occurrences int, segment binary"
_SPANS_SCHEMA = "segment binary, first bigint, stop bigint"
_RANGES_TYPE = "array<struct<start: bigint, stop: bigint>>"
_REMOVAL_SCHEMA = f"kept binary, spans {_RANGES_TYPE}, n_bytes bigint, n_removed bigint"

_WINDOWS_PER_BATCH = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


class Segmenter:
    """Splits byte strings into segments, using windows of ``window`` bytes and anchors of ``anchor`` bytes."""

    def __init__(self, window: int, anchor: int):
        self._window = window
        self._anchor = anchor
        self._choices = window - anchor + 1
        self._powers, self._inverses = (
            np.full(_WINDOWS_PER_BATCH + window, base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        self._powers *= np.uint64(_HASH_BASE)

    def cut(
        self, data: bytes | np.ndarray, offsets: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one row per segment: start, length, anchor, and whether the anchor repeats nearby.

        If given, ``offsets`` delimits the concatenated texts in ``data``. Segments never cross a text boundary.
        """
        return self._cut_texts(
            np.frombuffer(data, np.uint8),
            np.array([0, len(data)]) if offsets is None else offsets,
        )

    def _cut_texts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        segment_batches = [np.empty((0, 4), np.int64)]
        pos = 0
        while pos + self._window <= len(symbols):
            # End batches on a text boundary where possible, so a text's segments do not depend on its neighbours.
            batch_limit = pos + _WINDOWS_PER_BATCH + self._window - 1
            ends = offsets[slice(*offsets.searchsorted([pos, batch_limit], "right"))]
            ends, next_pos = (
                (ends, ends[-1])
                if len(ends)
                else (np.array([batch_limit]), pos + _WINDOWS_PER_BATCH)
            )
            if pos + self._window <= ends[-1]:
                segment_batches.append(
                    self._cut_step(symbols[pos : ends[-1]], ends - pos) + [pos, 0, 0, 0]
                )
            pos = next_pos
        return np.concatenate(segment_batches)

    def _cut_step(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = self._hashes(symbols)
        minimizers, width = hashes, 1
        while width < self._choices:
            shift = min(width, self._choices - width)
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            width = width + shift

        group_starts = np.union1d(run_starts(minimizers), ends[ends < len(minimizers)])
        text_stops = ends[ends.searchsorted(group_starts, "right")] - self._window + 1
        group_stops = np.minimum(
            np.append(group_starts[1:], len(minimizers)), text_stops
        )
        # Only in periodic text can a run of equal anchors exceed the number of anchor positions in a window.
        segment_counts = np.maximum(
            (group_stops - group_starts - 1) // self._choices + 1, 0
        )
        starts = group_starts.repeat(segment_counts) + self._choices * concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        lengths = (
            np.minimum(group_stops.repeat(segment_counts) - starts, self._choices)
            + self._window
            - 1
        )

        anchors = minimizers[starts]
        candidate_hashes = np.sort(hashes[hashes <= minimizers.max()])
        repeats_nearby = (
            candidate_hashes.searchsorted(anchors, "right")
            - candidate_hashes.searchsorted(anchors)
            > 1
        )
        return np.column_stack((starts, lengths, anchors, repeats_nearby))

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash of each anchor-length substring. Collisions only increase group size."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        (data * self._powers[: len(data)]).cumsum(out=prefix_sums[1:])
        scaled_hashes = prefix_sums[self._anchor :] - prefix_sums[: -self._anchor]
        return (scaled_hashes * self._inverses[: len(scaled_hashes)]).view(np.int64)


class WordSegmenter(Segmenter):
    """A segmenter that measures windows and anchors in words. Segments start and end on word boundaries."""

    def _cut_texts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts, stops = _word_bounds(_is_word_byte(symbols), offsets)
        first_word, n_words, *rest = (
            super()
            ._cut_texts(
                _word_hashes(symbols, starts, stops), starts.searchsorted(offsets)
            )
            .T
        )
        return np.column_stack(
            (
                starts[first_word],
                stops[first_word + n_words - 1] - starts[first_word],
                *rest,
            )
        )


def _word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte chunks. Collisions only increase group size."""
    chunk_counts = (stops - starts + 7) // 8
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_starts = starts.repeat(chunk_counts) + chunk_offsets
    excess_bytes = np.maximum(chunk_starts + 8 - stops.repeat(chunk_counts), 0)
    hashes = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))[
        chunk_starts
    ] << (8 * excess_bytes).view(np.uint64)
    hashes += (chunk_offsets + excess_bytes).view(np.uint64) * np.uint64(_HASH_BASE)
    for _ in range(2):
        hashes *= np.uint64(_HASH_BASE)
        hashes ^= hashes >> np.uint64(32)
    return np.add.reduceat(hashes, lengths_to_offsets(chunk_counts)[:-1])


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def _word_bounds(
    in_word: np.ndarray, offsets: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop position of each word in concatenated texts delimited by ``offsets``."""
    continues_word = np.concatenate(([False], in_word[:-1] & in_word[1:], [False]))[
        : len(in_word) + 1
    ]
    continues_word[offsets] = False
    return (in_word & ~continues_word[:-1]).nonzero()[0], (
        in_word & ~continues_word[1:]
    ).nonzero()[0] + 1


def _segment_pieces(
    pieces_df: DataFrame, window: int, anchor_length: int, by_words: bool
) -> DataFrame:
    """Return the segment positions in the ``data`` of each ``piece``. Segments are keyed by a 128-bit content hash."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = (WordSegmenter if by_words else Segmenter)(window, anchor_length)
        types = pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary()
        for batch in batches:
            data, offsets = unpack_binary(batch["data"])
            start, length, anchor, repeats_nearby = segmenter.cut(data, offsets).T
            if len(start):
                row_indices, view = offsets.searchsorted(
                    start, "right"
                ) - 1, memoryview(data)
                hashes = [
                    xxhash.xxh3_128_digest(view[a:b])
                    for a, b in zip(start.tolist(), (start + length).tolist())
                ]
                columns = map(
                    pa.array,
                    (
                        start - offsets[row_indices],
                        length,
                        anchor,
                        1 + repeats_nearby,
                        hashes,
                    ),
                    types,
                )
                yield pa.record_batch(
                    [batch["piece"].take(row_indices), *columns],
                    _SEGMENTS_SCHEMA.split()[::2],
                )

    return pieces_df.filter(F.length("data") >= window).mapInArrow(
        with_read_ahead(segment_batches), _SEGMENTS_SCHEMA
    )


def _assign_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Assign segments, already sorted by anchor, to consecutive shards. An anchor is never split across shards."""
    total_bytes, last_anchor, last_shard = 0, None, 0
    for batch in batches:
        anchors, (_, offsets) = batch["anchor"].to_numpy(), unpack_binary(batch["data"])
        group_starts = run_starts(anchors)
        shards = (total_bytes + offsets[group_starts]) // shard_bytes
        if anchors[0] == last_anchor:
            shards[0] = last_shard
        shard_starts = run_starts(shards)
        for shard, (start, stop) in zip(
            shards[shard_starts], pairwise([*group_starts[shard_starts], len(batch)])
        ):
            yield shard, batch[start:stop]
        total_bytes = total_bytes + offsets[-1]
        last_anchor = anchors[-1]
        last_shard = shards[-1]


def _find_candidate_segments(
    text: np.ndarray,
    offsets: np.ndarray,
    has_copies: np.ndarray,
    window: int,
    by_words: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment indices and ranges that may contain duplicates, pruning windows with a unique longer anchor."""
    segmenter = (WordSegmenter if by_words else Segmenter)(
        window, _anchor_lengths(window)[-2]
    )
    start, length, anchor, repeats_nearby = segmenter.cut(text, offsets).T
    _, group_ids, group_sizes = np.unique(
        anchor, return_inverse=True, return_counts=True
    )
    is_shared = group_sizes[group_ids] + repeats_nearby > 1
    parent_indices = offsets.searchsorted(start[is_shared], "right") - 1
    span_starts = np.where(has_copies, offsets[:-1], offsets[1:])
    span_stops = np.where(has_copies, offsets[1:], offsets[:-1])
    np.minimum.at(span_starts, parent_indices, start[is_shared])
    np.maximum.at(span_stops, parent_indices, (start + length)[is_shared])
    candidates = (span_starts < span_stops).nonzero()[0]
    return candidates, span_starts[candidates], span_stops[candidates]


def _find_duplicates_in_shard(
    batches: Iterable[pa.RecordBatch], window: int, by_words: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges covered by duplicate windows in each segment of a shard."""
    allocator, segment_metadata = SpillAllocator(), []

    def read_batches() -> Iterator[np.ndarray]:
        for batch in batches:
            data, offsets = unpack_binary(batch["data"])
            segment_metadata.append(
                (
                    batch["segment"].to_numpy(False),
                    batch["copies"].to_numpy() > 1,
                    np.diff(offsets),
                )
            )
            yield data

    text = allocator.concatenate(read_batches())
    segments, has_copies, lengths = map(np.concatenate, zip(*segment_metadata))
    offsets = lengths_to_offsets(lengths)
    candidates, starts, stops = _find_candidate_segments(
        text, offsets, has_copies, window, by_words
    )
    if not len(candidates):
        return
    text = allocator.concatenate(
        [
            text[span_start:stop]
            for span_start, stop in zip(starts.tolist(), stops.tolist())
        ]
    )
    segments = segments[candidates]
    has_copies = has_copies[candidates]
    skipped_bytes = starts - offsets[candidates]
    offsets = lengths_to_offsets(stops - starts)
    base_offsets = offsets[:-1] - skipped_bytes
    alphabet_size = 256
    if by_words:
        in_word = _is_word_byte(text)
        word_starts, word_stops = _word_bounds(in_word, offsets)
        words = pack_binary(
            text[in_word], lengths_to_offsets(word_stops - word_starts)
        ).dictionary_encode()
        # Use sorted ranks: first-appearance ids form ascending chains, which induced sorting handles one pop at a time.
        ranks = pc.rank(words.dictionary).to_numpy().astype(np.int32) - 1
        text, alphabet_size, offsets = (
            ranks[words.indices.to_numpy()],
            len(ranks),
            word_starts.searchsorted(offsets),
        )
    suffix_array, lcp = sort_suffixes(text, alphabet_size, window, allocator)

    # Known occurrences of the window at each position: 0 (crosses a segment boundary), 1, or 2 (two or more).
    occurrences = allocator.zeros(len(text), np.uint8)
    for (start, stop), is_duplicate in zip(
        pairwise(offsets.tolist()), has_copies.tolist()
    ):
        occurrences[start : stop - window + 1] = 1 + is_duplicate

    # Equal windows form a run in the suffix array whose longest common prefix (LCP) is at least the window length.
    run_offset, last_position, last_run = 0, 0, -1
    for block in allocator.blocks(len(text)):
        block_run_ids = run_offset + (lcp[block] < window).cumsum()
        valid_indices = occurrences.take(suffix_array[block]).nonzero()[0]
        positions = np.append(last_position, suffix_array[block][valid_indices])
        run_ids = np.append(last_run, block_run_ids[valid_indices])
        match_indices = (run_ids[1:] == run_ids[:-1]).nonzero()[0]
        occurrences[positions[match_indices]] = occurrences[
            positions[match_indices + 1]
        ] = 2
        run_offset = block_run_ids[-1]
        last_position = positions[-1]
        last_run = run_ids[-1]

    for block in allocator.blocks(len(text)):
        boundaries = (
            np.diff(occurrences[block] == 2, prepend=False, append=False).nonzero()[0]
            + block.start
        )
        segment_indices = offsets.searchsorted(boundaries[::2], "right") - 1
        span_start, stop = boundaries[::2], boundaries[1::2] + window - 1
        if by_words:
            span_start, stop = word_starts[span_start], word_stops[stop - 1]
        span_start, stop = (
            span_start - base_offsets[segment_indices],
            stop - base_offsets[segment_indices],
        )
        yield pa.record_batch(
            {
                "segment": pa.array(segments[segment_indices], pa.binary()),
                "first": span_start,
                "stop": stop,
            }
        )


def _find_duplicate_spans(
    segments_df: DataFrame, window: int, by_words: bool, shard_bytes: int
) -> DataFrame:
    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in groupby(_assign_shards(batches, shard_bytes), itemgetter(0)):
            yield from _find_duplicates_in_shard(
                map(itemgetter(1), shard), window, by_words
            )

    # Sorting costs far more than reading, so set the partition count explicitly to stop AQE from coalescing by size.
    # Small shards cost more per byte, so use the fewest tasks per core that fit the data within the shard size.
    spark = segments_df.sparkSession
    total_bytes = segments_df.agg(F.sum("length")).first()[0] or 1
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(total_bytes / (n_cores * shard_bytes))
    n_partitions = min(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    partitioned_df = segments_df.select(
        "anchor", "segment", "copies", "data"
    ).repartition(n_partitions, "anchor")
    return partitioned_df.sortWithinPartitions("anchor").mapInArrow(
        find_duplicates, _SPANS_SCHEMA
    )


@dataclass(frozen=True)
class _DuplicatePassageFinder:
    window: int
    by_words: bool
    shard_bytes: int
    max_group: int
    hold: Store

    def repeats(self, pieces_df: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        """Return the ranges (``piece``, ``first``, ``stop``) covered by duplicate windows in ``pieces_df``."""
        anchor_length, *remaining_lengths = anchor_lengths
        shared_df = self._shared_segments(
            pieces_df, anchor_length, may_cut_again=bool(remaining_lengths)
        )
        candidates_df = shared_df.filter(~F.col("all_copies"))

        representative = F.min(F.struct("piece", "start", "length")).alias("example")
        representatives_df = candidates_df.groupBy(
            "segment", "anchor", "is_common"
        ).agg(F.count("*").alias("copies"), representative)
        content = F.substring(
            "data", F.col("example.start") + 1, F.col("example.length")
        ).alias("data")
        joined_df = pieces_df.join(
            representatives_df.hint("merge"), F.col("piece") == F.col("example.piece")
        )
        distinct_df = self.hold(
            joined_df.select(
                "segment", "anchor", "is_common", "copies", "example.length", content
            )
        )

        spans_df = _find_duplicate_spans(
            distinct_df.filter(~F.col("is_common")),
            self.window,
            self.by_words,
            self.shard_bytes,
        )
        skewed_df = distinct_df.filter("is_common")
        if not skewed_df.isEmpty():
            resegmented_spans_df = self.repeats(
                skewed_df.select(F.col("segment").alias("piece"), "data"),
                remaining_lengths,
            )
            full_spans_df = skewed_df.filter("copies > 1").select(
                "segment", F.lit(0), F.length("data")
            )
            spans_df = spans_df.union(resegmented_spans_df).union(full_spans_df)

        # All windows in a segment overlap, so its duplicate windows merge into a single range.
        merged_spans_df = self.hold(
            spans_df.groupBy("segment").agg(
                F.min("first").alias("first"), F.max("stop").alias("stop")
            )
        )
        piece_spans_df = candidates_df.join(merged_spans_df, "segment").selectExpr(
            "piece", "start + first AS first", "start + stop AS stop"
        )
        return piece_spans_df.union(
            shared_df.filter("all_copies").selectExpr(
                "piece", "start", "start + length"
            )
        )

    def _shared_segments(
        self, pieces_df: DataFrame, anchor_length: int, may_cut_again: bool
    ) -> DataFrame:
        """Return the segments whose anchor occurs more than once.

        ``is_common`` flags skewed anchors to re-segment, and ``all_copies`` flags anchors whose segments are identical.
        """
        group_size = F.sum("occurrences")
        segment_hash = F.xxhash64("segment")
        with workspace() as materialize:
            segments_df = materialize(
                _segment_pieces(pieces_df, self.window, anchor_length, self.by_words)
            )
            anchor_stats_df = segments_df.groupBy("anchor").agg(
                group_size.alias("size"),
                ((group_size > self.max_group) & F.lit(may_cut_again)).alias(
                    "is_common"
                ),
                (
                    (F.count("*") > 1) & (F.min(segment_hash) == F.max(segment_hash))
                ).alias("all_copies"),
            )
            return self.hold(
                segments_df.join(
                    materialize(anchor_stats_df.filter("size > 1").drop("size")),
                    "anchor",
                ).drop("occurrences")
            )


def _anchor_lengths(window: int) -> list[int]:
    return sorted({window // 2, window + 1 - math.isqrt(window), window})


def _merge_spans(
    data: bytes, matches: Iterable[dict], whole_characters: bool
) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, stop in map(itemgetter("first", "stop"), matches):
        while whole_characters and start and data[start] >> 6 == 2:
            start -= 1
        while whole_characters and stop < len(data) and data[stop] >> 6 == 2:
            stop += 1
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(stop, spans[-1][1])
        else:
            spans.append((start, stop))
    return spans


def _remove_spans(
    data: bytes, matches: list[dict] | None, whole_characters: bool
) -> dict:
    removed_spans = _merge_spans(
        data, (span for span in matches or () if not span["stays"]), whole_characters
    )
    marked_spans = _merge_spans(
        data, (span for span in matches or () if span["stays"]), whole_characters
    )
    boundaries = [
        0,
        *(boundary for span in removed_spans for boundary in span),
        len(data),
    ]
    deduplicated = b"".join(
        data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    n_bytes = len(data)
    return {
        "kept": deduplicated,
        "spans": removed_spans,
        "n_bytes": n_bytes,
        "n_removed": n_bytes - len(deduplicated),
        "word_spans": marked_spans,
    }


def drop_duplicate_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
    max_group: int = MAX_GROUP_SIZE,
    min_words: int | None = None,
    mark_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once, within or across documents.

    Adds ``kept`` (the remaining bytes), ``spans`` (the maximal removed ranges), ``n_bytes`` and ``n_removed``. All
    occurrences are removed, including the first. Matches are found in the original input, may overlap, and never cross
    document boundaries.

    Null text is treated as empty, and ids may be null. Every row counts as an occurrence, so duplicate rows lose all
    their text if it meets the minimum length. Long documents are distributed across shards, an empty input produces no
    rows, and other columns pass through unless an output column has the same name.

    Args:
        whole_characters: Expand spans to character boundaries, so that ``kept`` is valid UTF-8.
        shard_bytes: Target bytes of text per suffix array. A task needs about 20 times this much spill space.
        max_group: Maximum occurrences of an anchor to sort together. Like ``shard_bytes``, it does not affect
            the result.
        min_words: Also remove repeated sequences of this many words, from first word to last, regardless of byte
            length. Words are split on ASCII whitespace, and whitespace differences are ignored when matching.
        mark_words: Find repeated sequences of this many words, like ``min_words``, but without removing them. Adds
            ``word_spans``, the maximal byte ranges they cover in the input.
    """
    if not 2 <= min_bytes < 2**16 - 1:
        raise ValueError("The minimum length must be from 2 to 65,534 bytes")
    if any(
        n_words is not None and not 2 <= n_words < 2**16 - 1
        for n_words in (min_words, mark_words)
    ):
        raise ValueError("The minimum length must be from 2 to 65,534 words")
    use_small_batches(docs.sparkSession)
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    piece_key = F.unhex(F.md5(F.concat_ws(":", "doc_id", F.xxhash64("text"))))

    with workspace() as materialize:
        pieces_df = docs.select(piece_key.alias("piece"), text_bytes.alias("data"))

        def find_spans(
            window: int, by_words: bool, mark_only: bool = False
        ) -> DataFrame:
            duplicates_df = _DuplicatePassageFinder(
                window, by_words, shard_bytes, max_group, materialize
            ).repeats(pieces_df, _anchor_lengths(window))
            return duplicates_df.select(
                "piece",
                F.struct("first", "stop", F.lit(mark_only).alias("stays")).alias(
                    "span"
                ),
            )

        spans_df = find_spans(min_bytes, by_words=False)
        if min_words is not None:
            spans_df = spans_df.union(find_spans(min_words, by_words=True))
        if mark_words is not None:
            spans_df = spans_df.union(
                find_spans(mark_words, by_words=True, mark_only=True)
            )
        span_lookup_df = store(
            spans_df.groupBy("piece").agg(
                F.sort_array(F.collect_set("span")).alias("spans")
            )
        )

    @read_ahead_udf(
        _REMOVAL_SCHEMA
        if mark_words is None
        else f"{_REMOVAL_SCHEMA}, word_spans {_RANGES_TYPE}"
    )
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
        fields = {
            "kept": pa.binary(),
            "spans": pa.list_(span_type),
            "n_bytes": pa.int64(),
            "n_removed": pa.int64(),
        }
        if mark_words is not None:
            fields["word_spans"] = pa.list_(span_type)
        for texts, spans in batches:
            rows = zip(texts.to_pylist(), spans.to_pylist())
            yield pa.array(
                [
                    _remove_spans(text, doc_spans, whole_characters)
                    for text, doc_spans in rows
                ],
                pa.struct(fields),
            )

    return join_lookup(
        docs,
        span_lookup_df,
        {"piece": piece_key},
        lambda match: remove_spans_udf(text_bytes, match["spans"]),
    )
