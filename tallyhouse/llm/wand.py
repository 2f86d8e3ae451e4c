"""Block-max WAND (Ding and Suel, 2011) over the posting lists of one shard, processing blocks in batches."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, run_starts

BLOCK_DOCS = 128

_STRIDE_GROWTH = 256
_LAGGING_SHARE = 0.6
_DENSE_CELLS = 1 << 22
_ROUNDING_MARGIN = 1 - 1e-9


class TopK:
    """Running top-k documents for one query, ordered by score descending, then id ascending."""

    def __init__(self, k: int):
        self._k = k
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.threshold = np.finfo(float).tiny
        """Pruning threshold. A document whose score upper bound is below it cannot enter the top k."""

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        is_competitive = scores >= self.threshold
        if is_competitive.any():
            ids = np.concatenate((self.ids, ids[is_competitive]))
            scores = np.concatenate((self.scores, scores[is_competitive]))
            top_indices = np.lexsort((ids, -scores))[: self._k]
            self.ids, self.scores = ids[top_indices], scores[top_indices]
            if len(top_indices) == self._k:
                self.threshold = self.scores[-1] * _ROUNDING_MARGIN


class BlockMaxIndex:
    """Inverted index split into fixed-width document blocks, with the maximum impact per posting list and block.

    A document's score is the sum of its impacts in the posting lists of the query terms.

    Args:
        doc_ids: Document ids, indexed by document number.
        list_sizes: Length of each term's posting list. Must be nonzero.
        docs, impacts: Concatenated posting lists, each sorted by ascending document number.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        list_sizes: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
        block_docs: int = BLOCK_DOCS,
    ):
        self._doc_ids = doc_ids
        self._docs = docs
        self._impacts = impacts
        self._block_docs = block_docs
        self._blocks = -(-len(doc_ids) // block_docs)
        list_starts = lengths_to_offsets(list_sizes)

        # One entry per (list, block). Keys are sorted, so one vectorized binary search advances many cursors.
        keys = (
            np.repeat(np.arange(len(list_sizes)) * self._blocks, list_sizes)
            + docs // block_docs
        )
        starts = run_starts(keys)
        self._entry_keys = keys[starts]
        self._entry_starts = np.append(starts, len(docs))
        self._entry_max = np.maximum.reduceat(impacts, starts)
        self._list_entries = self._entry_starts.searchsorted(list_starts)
        self._list_max = np.maximum.reduceat(impacts, list_starts[:-1])

        # Also store the longest lists in a dense matrix for constant-time lookup by document.
        longest = np.argsort(-list_sizes)[: _DENSE_CELLS // len(doc_ids)]
        self._dense_column = np.full(len(list_sizes), -1)
        self._dense_column[longest] = np.arange(len(longest))
        self._dense = np.zeros((len(doc_ids), len(longest)))
        postings = concat_ranges(list_starts[longest], list_sizes[longest])
        self._dense[
            docs[postings], np.arange(len(longest)).repeat(list_sizes[longest])
        ] = impacts[postings]

        self.scored = 0
        """Number of fully scored documents."""

    def search(self, terms: np.ndarray, top_k: TopK) -> None:
        """Offer every competitive document to ``top_k``. Expects terms rarest first and sums impacts in that order."""
        key_offsets = terms * self._blocks
        upper_bounds = self._list_max[terms]
        cursors = self._list_entries[terms]
        ends = self._list_entries[terms + 1]
        nonessential_bounds = np.where(
            self._dense_column[terms] < 0, np.inf, upper_bounds
        )[::-1].cumsum()
        stride = _STRIDE_GROWTH if len(top_k.ids) else 1
        while True:
            # The pivot is the first block at which the cumulative upper bound, in cursor order, reaches the threshold.
            cursor_blocks = np.where(
                cursors < ends,
                self._entry_keys.take(cursors, mode="clip") - key_offsets,
                self._blocks,
            )
            order = cursor_blocks.argsort()
            pivot_index = upper_bounds[order].cumsum().searchsorted(top_k.threshold)
            if (
                pivot_index == len(order)
                or (pivot := cursor_blocks[order[pivot_index]]) == self._blocks
            ):
                return
            before_pivot = (cursor_blocks < pivot).nonzero()[0]
            cursors[before_pivot] = self._entry_keys.searchsorted(
                key_offsets[before_pivot] + pivot
            )
            stops = (
                self._entry_keys.searchsorted(key_offsets + pivot + stride)
                if pivot + stride < self._blocks
                else ends
            )
            n_essential = len(terms) - nonessential_bounds.searchsorted(
                _LAGGING_SHARE * top_k.threshold
            )
            self._visit(terms, n_essential, cursors, stops, top_k)
            cursors, stride = stops, stride * _STRIDE_GROWTH

    def _visit(
        self,
        terms: np.ndarray,
        n_essential: int,
        starts: np.ndarray,
        stops: np.ndarray,
        top_k: TopK,
    ) -> None:
        """Score the candidate documents in entries ``starts`` to ``stops`` of the terms' posting lists.

        Blocks whose summed maxima are below the threshold are skipped. In the remaining blocks, only the first
        ``n_essential`` lists are scanned. The non-essential lists (the long lists of common terms) cannot reach the
        threshold on their own. Their block maxima serve as upper bounds, and their exact impacts are looked up only
        for documents that are still competitive.
        """
        sizes = stops - starts
        entries = concat_ranges(starts, sizes)
        split = sizes[:n_essential].sum()
        block_ids = self._entry_keys.take(entries) - (terms * self._blocks).repeat(
            sizes
        )
        maxima = self._entry_max[entries]
        nonessential_bounds = np.bincount(
            block_ids[split:], maxima[split:], self._blocks
        )
        is_competitive = (
            np.bincount(block_ids[:split], maxima[:split], self._blocks)
            + nonessential_bounds
            >= top_k.threshold
        )

        entries = entries[:split].compress(is_competitive.take(block_ids[:split]))
        posting_starts = self._entry_starts.take(entries)
        postings = concat_ranges(
            posting_starts, self._entry_starts.take(entries + 1) - posting_starts
        )
        scores = np.bincount(
            self._docs.take(postings),
            self._impacts.take(postings),
            self._blocks * self._block_docs,
        )

        candidates = (
            scores + nonessential_bounds.repeat(self._block_docs) >= top_k.threshold
        ).nonzero()[0]
        nonessential_impacts = self._dense.take(
            candidates[:, None] * self._dense.shape[1]
            + self._dense_column[terms[n_essential:]]
        )
        self.scored += len(candidates)
        top_k.offer(
            self._doc_ids[candidates],
            np.column_stack((scores[candidates], nonessential_impacts)).cumsum(axis=1)[
                :, -1
            ],
        )
