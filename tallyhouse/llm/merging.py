"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

The adjacent token pair with the lowest rank is merged, leftmost first, until no ranked pair remains. Leaf ``i`` of the
tree stores ``rank * width + i`` for the pair starting at byte ``i``, and each internal node stores the minimum of its
children, so the root identifies the next merge. A merge updates only the leaves of the two merged tokens and the
preceding token, so encoding an n-byte piece takes O(n log n).
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from tallyhouse.llm.arrays import lengths_to_offsets, pack_binary, concat_ranges

NO_RANK = (1 << 24) - 1
"""Sentinel greater than any vocabulary rank."""

_MAX_VECTORIZED_WIDTH = 128


class BpeMerger:
    """Encodes pieces of text as token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: Mapping[bytes, int], pair_ranks: pd.Series):
        self._ranks = ranks
        self._pair_index = pair_ranks.index
        self._pair_ranks = np.append(pair_ranks, NO_RANK)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    @staticmethod
    def pair_table(ranks: Mapping[bytes, int]) -> pd.Series:
        """Map ``left_id << 24 | right_id`` to the merged token's rank for every mergeable token pair."""
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pair_ranks = {
            ranks[left] << 24 | ranks[right]: rank
            for left, right, rank in splits
            if left in ranks and right in ranks
        }
        return pd.Series(pair_ranks, dtype=np.int64)

    def encode(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each piece. A piece already in the vocabulary maps directly to its id."""
        encoded = [b""] * len(pieces)
        indices_by_width = defaultdict(list)
        for i, piece in enumerate(pieces):
            if piece in self._ranks:
                encoded[i] = self._ranks[piece].to_bytes(4, "little")
            else:
                indices_by_width[1 << len(piece).bit_length()].append(i)
        for width, indices in indices_by_width.items():
            group = [pieces[i] for i in indices]
            merged = (
                self.merge_together(group, width)
                if width <= _MAX_VECTORIZED_WIDTH
                else map(self.merge, group)
            )
            for i, ids in zip(indices, merged):
                encoded[i] = ids
        return encoded

    def merge(self, piece: bytes) -> bytes:
        """Apply BPE merges to a single piece of any length."""
        size, get_rank = len(piece), self._ranks.get
        width = 1 << size.bit_length()
        tree = [NO_RANK * width] * (2 * width)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def update_leaf(start: int, end: int) -> None:
            """Set leaf ``start`` to the pair ending at ``end``, or clear it if ``end`` is out of bounds."""
            rank = get_rank(piece[start:end], NO_RANK) if end <= size else NO_RANK
            node = width + start
            min_value = rank * width + start
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])

        for start in range(size - 1):
            update_leaf(start, start + 2)
        while tree[1] < NO_RANK * width:
            left = tree[1] % width
            right = next_pos[left]
            end = next_pos[left] = next_pos[right]
            prev_pos[end] = left
            update_leaf(right, size + 1)
            update_leaf(left, next_pos[end])
            if left:
                update_leaf(prev_pos[left], end)

        ids, start = [], 0
        while start < size:
            ids.append(self._ranks[piece[start : next_pos[start]]])
            start = next_pos[start]
        return struct.pack(f"<{len(ids)}I", *ids)

    def merge_together(self, pieces: Sequence[bytes], width: int) -> Sequence[bytes]:
        """Vectorized :meth:`merge` for pieces shorter than ``width``. Their trees share arrays and update in lockstep."""
        sizes = np.fromiter(map(len, pieces), np.int64)
        n_slots = len(pieces) * width
        # Padding slots and slots vacated by a merge hold no token, so they never start a pair.
        tokens = np.full(n_slots + 1, NO_RANK)
        tokens[concat_ranges(np.arange(0, n_slots, width), sizes)] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        next_pos = np.arange(1, n_slots + 1)
        prev_pos = np.arange(-1, n_slots - 1)

        def compute_leaves(starts: np.ndarray) -> np.ndarray:
            pair_indices = self._pair_index.get_indexer(
                tokens[starts] << 24 | tokens[next_pos[starts]]
            )
            return (
                self._pair_ranks[pair_indices] * width + (starts & width - 1)
            ).astype(np.int32)

        levels = [compute_leaves(np.arange(n_slots))]
        while len(levels[-1]) > len(pieces):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        roots = levels[-1]
        while len(active := (roots < NO_RANK * width).nonzero()[0]):
            left = active * width + (roots[active] & width - 1)
            right = next_pos[left]
            tokens[left], tokens[right] = roots[active] // width, NO_RANK
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            nodes = np.concatenate((prev_pos[left], left, right))
            levels[0][nodes] = min_values = compute_leaves(nodes)
            for child_level, level in zip(levels, levels[1:]):
                nodes, min_values = nodes >> 1, np.minimum(
                    min_values, child_level[nodes ^ 1]
                )
                level[nodes] = min_values

        has_token = tokens[:-1] != NO_RANK
        offsets = lengths_to_offsets(has_token.reshape(-1, width).sum(axis=1))
        return pack_binary(tokens[:-1][has_token].astype("<u4"), offsets).to_numpy(
            zero_copy_only=False
        )
