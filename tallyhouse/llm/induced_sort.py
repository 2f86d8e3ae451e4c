"""Suffix array and longest common prefix (LCP) array construction for one shard, using disk-based SA-IS.

A suffix is *L-type* (``_FALLING``) if it is larger than the next one and *S-type* (``_RISING``) otherwise. An S-type
suffix preceded by an L-type one is *leftmost S-type*, or *LMS* (``_TURN``). Given the sorted LMS suffixes, one
ascending pass through a priority queue induces the order of all L-type suffixes, and one descending pass induces the
order of all S-type suffixes. The LMS suffixes are sorted by recursing on a text of at most half the length. LCP values
are stored in the queues alongside their suffixes.

See Nong, Zhang and Chan (2009) for induced sorting, and Bingmann, Fischer and Osipov (2013) for inducing LCP arrays
in external memory. Every array that grows with the shard is memory-mapped and processed one block at a time, so a
task's working memory does not depend on the shard size.
"""

from __future__ import annotations

import mmap
import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_SIZE = 1 << 16

SuffixTuples = tuple[np.ndarray, np.ndarray | None]
"""Ordered suffix positions and, if known, the LCP of each suffix with the previous one."""

_FALLING, _RISING, _TURN, _NOTHING = 0, 1, 2, -1
_INDUCED, _SEEDED = 0, 1
_INDEX_BITS = 24
_LOOK_BACK = 256


class SpillAllocator:
    """Allocates arrays backed by temporary files in Spark's spill directory, which are freed once unreferenced."""

    def __init__(self, block: int = BLOCK_SIZE):
        if not 0 < block <= 1 << _INDEX_BITS:
            raise ValueError(f"A block holds from 1 to 2^{_INDEX_BITS} items")
        self.block = block
        self._folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None

    def zeros(self, size: int, dtype: type) -> np.ndarray:
        if size <= self.block:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self._folder) as file:
            file.truncate(size * np.dtype(dtype).itemsize)
            return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)

    def concatenate(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Stream ``chunks`` into one memory-mapped byte array. The input must contain at least one byte."""
        with tempfile.TemporaryFile(dir=self._folder) as file:
            file.writelines(chunks)
            file.flush()
            return np.frombuffer(mmap.mmap(file.fileno(), 0), np.uint8)

    def blocks(self, size: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        ]


class _SymbolBuckets:
    """Holds ``items`` stably sorted by symbol, with the symbol, start offset and size of each bucket."""

    def __init__(self, symbols: np.ndarray, items: np.ndarray):
        packed = symbols.astype(np.int64) << _INDEX_BITS | items
        packed.sort()
        self.items = packed & ((1 << _INDEX_BITS) - 1)
        sorted_symbols = packed >> _INDEX_BITS
        is_boundary = np.empty(len(sorted_symbols) + 1, bool)
        is_boundary[0] = is_boundary[-1] = True
        np.not_equal(sorted_symbols[1:], sorted_symbols[:-1], out=is_boundary[1:-1])
        boundaries = is_boundary.nonzero()[0]
        self.starts = boundaries[:-1]
        self.symbols, self.sizes = (
            sorted_symbols[self.starts],
            boundaries[1:] - self.starts,
        )


class _DiskPriorityQueue:
    """A monotone priority queue of suffix tuples, ordered by first symbol, then sub-bucket, then insertion order.

    Each symbol has an induced and a seeded sub-bucket. Their sizes are known in advance, so each gets a preallocated
    region of the queue's files. Pushes append to that region, and pops read the files sequentially. The ``shared``
    attribute holds the LCP values.
    """

    def __init__(
        self,
        spill: SpillAllocator,
        induced_counts: np.ndarray,
        seeded_counts: np.ndarray,
        descending: bool,
        with_prefixes: bool,
    ):
        self._tails = [
            spill.zeros(len(induced_counts), induced_counts.dtype)
            for _ in (_INDUCED, _SEEDED)
        ]
        induced_starts, seeded_starts = self._tails
        step = -1 if descending else 1
        np.add(induced_counts, seeded_counts, out=induced_starts)
        np.cumsum(
            induced_starts[::step],
            dtype=induced_counts.dtype,
            out=seeded_starts[::step],
        )
        size = int(seeded_starts[::step][-1])
        seeded_starts -= seeded_counts
        np.subtract(seeded_starts, induced_counts, out=induced_starts)

        self.positions = spill.zeros(size, induced_counts.dtype)
        self.positions.fill(-1)
        self.shared = spill.zeros(size + 1, np.uint16) if with_prefixes else None
        self._head = 0
        self._reach = spill.block
        self._block = spill.block

    def push(
        self,
        sub_bucket: int,
        buckets: _SymbolBuckets,
        positions: np.ndarray,
        lcp: np.ndarray | None,
    ) -> None:
        tails = self._tails[sub_bucket][buckets.symbols]
        self._tails[sub_bucket][buckets.symbols] = tails + buckets.sizes
        slots = (tails - buckets.starts).repeat(buckets.sizes) + np.arange(
            len(positions)
        )
        self.positions[slots] = positions
        if lcp is not None:
            self.shared[slots] = lcp

    def pop(self) -> slice | None:
        """Pop a batch of tuples that no later push can precede and return their slots, or None when exhausted."""
        if self._head == len(self.positions):
            return None
        is_empty = self.positions[self._head : self._head + self._reach] < 0
        count = int(is_empty.argmax()) or len(is_empty)
        self._head, self._reach = self._head + count, min(self._block, 4 * count + 4096)
        return slice(self._head - count, self._head)

    def waits_for(self, symbol: int) -> bool:
        """Return whether a tuple induced with ``symbol`` would be popped next."""
        return self._tails[_INDUCED][symbol] == self._head

    def push_and_pop(
        self, symbol: int, positions: np.ndarray, lcp: np.ndarray | None
    ) -> None:
        """Push induced tuples and pop them immediately. :meth:`waits_for` must be true for ``symbol``."""
        slots = slice(self._head, self._head + len(positions))
        self.positions[slots] = positions
        if lcp is not None:
            self.shared[slots] = lcp
        self._tails[_INDUCED][symbol] = self._head = slots.stop

    def backwards(self) -> SuffixTuples:
        return self.positions[::-1], None if self.shared is None else self.shared[:0:-1]


class _RangeMinStack:
    """Answers range minimum queries over the LCP values popped so far, keeping earlier batches as a monotonic stack."""

    def __init__(self):
        self._slots = np.empty(0, np.int64)
        self._values = np.empty(0, np.uint16)

    def extend(
        self,
        popped: slice,
        lcp: np.ndarray,
        range_starts: np.ndarray,
        range_ends: np.ndarray,
    ) -> np.ndarray:
        """Add a popped batch and return the minimum of each inclusive slot range. All ranges must end in this batch."""
        values = np.concatenate((self._values, lcp))
        size = len(values)
        offset = popped.start - len(self._values)
        low = range_starts - offset
        high = range_ends - (offset - 1)
        cross_batch = (range_starts < popped.start).nonzero()[0]
        low[cross_batch] = self._slots.searchsorted(range_starts[cross_batch])

        level = np.frexp(high - low)[1].astype(np.int64) - 1
        sparse_table = np.empty((level.max(initial=0) + 1, size), np.uint16)
        sparse_table[0] = prev_row = values
        for row in range(1, len(sparse_table)):
            half = 1 << (row - 1)
            prev_row = np.minimum(
                prev_row[:-half],
                prev_row[half:],
                out=sparse_table[row, : len(prev_row) - half],
            )
        row_start = level * size
        minima = np.minimum(
            sparse_table.take(row_start + low),
            sparse_table.take(row_start + high - (1 << level)),
        )

        suffix_min = np.minimum.accumulate(values[::-1])[::-1]
        stack = np.concatenate(
            ((suffix_min[:-1] < suffix_min[1:]).nonzero()[0], [size - 1])
        )
        split = stack.searchsorted(len(self._values))
        self._slots, self._values = (
            np.concatenate((self._slots[stack[:split]], stack[split:] + offset)),
            values[stack],
        )
        return minima


class _RecursionLevel:
    """The text at one recursion level, with each suffix's type and the run length of its first symbol."""

    def __init__(
        self,
        symbols: np.ndarray,
        alphabet_size: int,
        max_lcp: int,
        spill: SpillAllocator,
    ):
        self.symbols = symbols
        self.cap = max_lcp
        self.spill = spill
        size = len(symbols)
        self.index_type = np.int32 if size < 2**31 - 2 else np.int64
        # The extra last element is a sentinel for position -1.
        self.kinds = spill.zeros(size + 1, np.int8)
        self.kinds[-1] = _NOTHING
        self.repeats = spill.zeros(size, np.uint16)
        self._classify()

        self.counts = spill.zeros(3 * alphabet_size, self.index_type)
        for block in spill.blocks(size):
            np.add.at(
                self.counts,
                3 * symbols[block].astype(np.int64) + self.kinds[block],
                self.index_type(1),
            )
        self.counts = self.counts.reshape(-1, 3).T
        np.add(self.counts[_RISING], self.counts[_TURN], out=self.counts[_RISING])

    def _classify(self) -> None:
        """Compute suffix types and run lengths from right to left.

        A run of equal symbols is S-type if the next symbol is larger. The last run is L-type.
        """
        next_symbol = -1
        next_type = _FALLING
        next_run_length = 0
        for block in reversed(self.spill.blocks(len(self.symbols))):
            window = np.append(self.symbols[block].astype(np.int64), next_symbol)
            size = len(window) - 1
            run_ends = np.append((window[:-1] != window[1:]).nonzero()[0], size)
            run_lengths = np.diff(run_ends, prepend=-1)
            types = np.append(
                window[run_ends[:-1]] < window[run_ends[:-1] + 1], next_type
            ).repeat(run_lengths)
            run_ends[-1] += next_run_length - 1
            self.repeats[block] = np.minimum(
                run_ends.repeat(run_lengths)[:-1] - np.arange(-1, size - 1), self.cap
            )
            next_symbol = window[0]
            next_type = types[0]
            next_run_length = int(self.repeats[block.start])
            self.kinds[block] = types[:-1]
            self.kinds[block.start + 1 + (types[:-1] < types[1:]).nonzero()[0]] = _TURN

    def turns(self) -> np.ndarray:
        """Return the LMS positions in text order, followed by the text length."""
        lms_positions = self.spill.zeros(
            int(self.counts[_TURN].sum()) + 1, self.index_type
        )
        offset = 0
        for block in self.spill.blocks(len(self.symbols)):
            block_positions = (self.kinds[block] == _TURN).nonzero()[0] + block.start
            lms_positions[offset : offset + len(block_positions)] = block_positions
            offset += len(block_positions)
        lms_positions[-1] = len(self.symbols)
        return lms_positions

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the LCP of the suffixes at each pair of positions, capped at ``limit``."""
        limit = np.minimum(limit, len(self.symbols) - np.maximum(left, right))
        lcp = np.zeros(len(left), np.int64)
        active = (limit > 0).nonzero()[0]
        depth = 0
        while len(active):
            active = active.compress(
                self.symbols.take(left[active] + depth)
                == self.symbols.take(right[active] + depth)
            )
            lcp[active] = depth = depth + 1
            active = active.compress(limit[active] > depth)
        return lcp

    def induce(
        self, lms_suffixes: Iterable[SuffixTuples], with_prefixes: bool
    ) -> SuffixTuples:
        """Induce the ascending order of all suffixes from the order of the LMS suffixes."""
        l_suffixes = self._falling(*self._sweep(lms_suffixes, False, with_prefixes))
        return self._sweep(l_suffixes, True, with_prefixes)

    def _falling(
        self, positions: np.ndarray, lcp: np.ndarray | None
    ) -> Iterator[SuffixTuples]:
        for block in self.spill.blocks(len(positions)):
            l_indices = (self.kinds.take(positions[block]) == _FALLING).nonzero()[0]
            yield positions[block][l_indices], (
                None if lcp is None else lcp[block][l_indices]
            )

    def _sweep(
        self, seeds: Iterable[SuffixTuples], descending: bool, with_prefixes: bool
    ) -> SuffixTuples:
        """Run one induction pass and return the suffixes in reverse pop order.

        For each popped suffix, push its predecessor in the text if that has the type being induced.
        """
        induced_type, seed_type = (
            (_RISING, _FALLING) if descending else (_FALLING, _TURN)
        )
        queue = _DiskPriorityQueue(
            self.spill,
            self.counts[induced_type],
            self.counts[seed_type],
            descending,
            with_prefixes,
        )
        for positions, lcp in seeds:
            buckets = _SymbolBuckets(
                self.symbols.take(positions), np.arange(len(positions))
            )
            queue.push(
                _SEEDED,
                buckets,
                positions[buckets.items],
                lcp[buckets.items] if with_prefixes else None,
            )

        # Per symbol, the slot of the last suffix to induce into its bucket, offset by 2; 0 means none yet.
        last_inducers = self.spill.zeros(self.counts.shape[1], self.index_type)
        rmq = _RangeMinStack()
        if not descending:
            # The empty suffix implicitly precedes slot 0 and induces the suffix at the last position.
            queue.push(
                _INDUCED,
                _SymbolBuckets(self.symbols[-1:], np.arange(1)),
                np.array([len(self.symbols) - 1]),
                None,
            )
            last_inducers[self.symbols[-1]] = 1

        while popped := queue.pop():
            num_skipped = self._skip_repeats(queue, popped)
            popped = slice(popped.start, popped.stop + num_skipped)
            predecessors = queue.positions[popped] - np.int64(1)
            types = self.kinds[predecessors]
            if num_skipped:
                types[:num_skipped], last_inducers[self.symbols[predecessors[0]]] = (
                    _NOTHING,
                    popped.start + num_skipped + 1,
                )
            sources = (types > _FALLING if descending else types == _FALLING).nonzero()[
                0
            ]
            buckets = _SymbolBuckets(self.symbols[predecessors[sources]], sources)
            lcp = None
            if with_prefixes:
                # The LCP of adjacent suffixes in a bucket is 1 + the LCP of the two suffixes that induced them.
                slots = buckets.items + popped.start
                prev_inducers = last_inducers[buckets.symbols]
                last_inducers[buckets.symbols] = (
                    slots[buckets.starts + buckets.sizes - 1] + 2
                )
                range_starts = np.empty_like(slots)
                range_starts[1:], range_starts[buckets.starts] = slots[
                    :-1
                ] + 1, np.maximum(prev_inducers - 1, 0)
                popped_lcp = self._across_lanes(queue, popped, keep=descending)
                lcp = np.minimum(
                    rmq.extend(popped, popped_lcp, range_starts, slots) + 1, self.cap
                )
                lcp[buckets.starts[prev_inducers == 0]] = 0
            queue.push(_INDUCED, buckets, predecessors[buckets.items], lcp)
        return queue.backwards()

    def _skip_repeats(self, queue: _DiskPriorityQueue, popped: slice) -> int:
        """Induce through runs in bulk when all popped suffixes start with equal-length runs of the same symbol.

        This avoids one pop per repeated symbol. Returns the number of additional tuples popped.
        """
        positions = queue.positions[popped]
        first, last = positions[0], positions[-1]
        symbol = self.symbols[first]
        run_length = int(self.repeats[first])
        if (
            symbol != self.symbols[last]
            or run_length != self.repeats[last]
            or not queue.waits_for(symbol)
        ):
            return 0
        steps = np.arange(
            1, min(self.spill.block // len(positions), positions.min() + 1, _LOOK_BACK)
        )[:, None]
        steps = steps[
            np.logical_and.accumulate(
                (self.symbols[positions - steps] == symbol).all(axis=1)
            )
        ]
        lcp = None
        if queue.shared is not None:
            lcp = np.minimum(
                np.append(run_length - 1, queue.shared[popped][1:]) + steps, self.cap
            ).ravel()
        queue.push_and_pop(symbol, (positions - steps).ravel(), lcp)
        return len(steps) * len(positions)

    def _across_lanes(
        self, queue: _DiskPriorityQueue, popped: slice, keep: bool
    ) -> np.ndarray:
        """Return the LCP values of a popped batch, filling in those at L/S boundaries.

        Where an L-type and an S-type suffix are adjacent in a bucket, their LCP is the shorter of their run lengths.
        If ``keep`` is true, the queue's values are updated in place.
        """
        lcp = queue.shared[popped] if keep else queue.shared[popped].copy()
        boundaries = (lcp == 0).nonzero()[0][popped.start == 0 :]
        current = queue.positions[boundaries + popped.start]
        previous = queue.positions[boundaries + (popped.start - 1)]
        same_symbol = self.symbols.take(current) == self.symbols.take(previous)
        lcp[boundaries] = same_symbol * np.minimum(
            self.repeats.take(current), self.repeats.take(previous)
        )
        return lcp


def _name_lms_substrings(
    level: _RecursionLevel, lms_positions: np.ndarray
) -> tuple[np.ndarray, int]:
    """Replace each LMS substring with its rank, and return the reduced text and its alphabet size."""
    spill = level.spill
    num_lms = len(lms_positions) - 1
    substring_order, _ = level.induce(
        ((lms_positions[block], None) for block in spill.blocks(num_lms)),
        with_prefixes=False,
    )
    lms_index_lookup = spill.zeros(len(level.symbols) // 2 + 1, level.index_type)
    for block in spill.blocks(num_lms):
        lms_index_lookup[lms_positions[block] // 2] = np.arange(block.start, block.stop)

    # The last LMS substring extends past the end of the text and is unique, so it is a safe initial predecessor.
    ranks = spill.zeros(num_lms, level.index_type)
    alphabet_size = 0
    prev_index = num_lms - 1
    for block in spill.blocks(len(substring_order)):
        positions = substring_order[block].compress(
            level.kinds.take(substring_order[block]) == _TURN
        )
        lms_indices = np.concatenate(
            ([prev_index], lms_index_lookup.take(positions // 2))
        )
        starts = lms_positions[lms_indices].astype(np.int64)
        lengths = lms_positions[lms_indices + 1] - starts + 1
        lcp_limits = lengths[1:] * (lengths[1:] == lengths[:-1])
        is_new = level.common_prefix(starts[1:], starts[:-1], lcp_limits) < lengths[1:]
        ranks[lms_indices[1:]] = alphabet_size - 1 + is_new.cumsum()
        alphabet_size = alphabet_size + int(is_new.sum())
        prev_index = lms_indices[-1]
    return ranks, alphabet_size


def _iter_sorted_lms_suffixes(
    level: _RecursionLevel,
    lms_positions: np.ndarray,
    reduced_sa: np.ndarray,
    reduced_lcp: np.ndarray,
) -> Iterator[SuffixTuples]:
    """Map the reduced text's suffix and LCP arrays back to LMS positions and LCP values in this level's text."""
    for block in level.spill.blocks(len(reduced_sa)):
        lms_indices = reduced_sa[block].astype(np.int64)
        prev_indices = np.concatenate(
            (
                [reduced_sa[block.start - 1] if block.start else len(reduced_sa)],
                lms_indices[:-1],
            )
        )
        positions = lms_positions[lms_indices]
        mismatch_starts = lms_positions[lms_indices + reduced_lcp[block]].astype(
            np.int64
        )
        base_lcp = np.minimum(mismatch_starts - positions, level.cap)
        extra_lcp = level.common_prefix(
            mismatch_starts,
            lms_positions[prev_indices + reduced_lcp[block]].astype(np.int64),
            level.cap - base_lcp,
        )
        yield positions, base_lcp + extra_lcp


def sort_suffixes(
    symbols: np.ndarray, alphabet_size: int, max_lcp: int, spill: SpillAllocator
) -> SuffixTuples:
    """Build the suffix array of ``symbols`` (0 to ``alphabet_size - 1``) and its LCP array, capped at ``max_lcp``."""
    if not 0 < max_lcp < 2**16 - 1:
        raise ValueError("Common prefixes are counted up to a length from 1 to 65,534")
    if not len(symbols):
        return np.empty(0, np.int32), np.empty(0, np.uint16)
    level = _RecursionLevel(symbols, alphabet_size, max_lcp, spill)
    lms_positions = level.turns()
    sorted_lms = _iter_sorted_lms_suffixes(
        level,
        lms_positions,
        *_sort_reduced(*_name_lms_substrings(level, lms_positions), max_lcp, spill),
    )
    return level.induce(sorted_lms, with_prefixes=True)


def _sort_reduced(
    ranks: np.ndarray, alphabet_size: int, max_lcp: int, spill: SpillAllocator
) -> SuffixTuples:
    if alphabet_size < len(ranks):
        return sort_suffixes(ranks, alphabet_size, max_lcp, spill)
    suffix_array = spill.zeros(len(ranks), ranks.dtype)
    for block in spill.blocks(len(ranks)):
        suffix_array[ranks[block]] = np.arange(block.start, block.stop)
    return suffix_array, spill.zeros(len(ranks), np.uint16)
