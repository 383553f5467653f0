"""Exact top-k dot-product search over sparse vectors, using a block-max inverted index.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011). Rows are
split into blocks, and each term's posting list stores its maximum weight per block. Those maxima
bound the score of any row in a block. Blocks are scanned in descending order of bound until none
can reach the current k-th score. Queries are batched because a single query's arrays are so short
that NumPy call overhead would outweigh the arithmetic.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from starcart.llm.arrays import positions_within_runs, concat_ranges

_INITIAL_BLOCKS = 4
# Approximate number of postings and scores a query batch holds if it scans every block.
_BATCH_ENTRIES = 1 << 21

# The terms and weights of a vector, or the rows and scores of its matches.
SparseVector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """An inverted index of postings, each a row, a term below ``num_terms`` and a positive weight.

    Pruning is most effective when similar rows have nearby row numbers.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        num_terms: int,
        block_size: int = 64,
    ):
        order = np.lexsort((rows, terms))
        terms = terms[order]
        self._weights = weights[order]
        blocks, self._places = np.divmod(rows[order], block_size)
        self._block_size = block_size
        self._block_count = blocks.max(initial=0) + 1
        self._postings = np.bincount(terms, minlength=num_terms)

        # A segment holds the postings of one term in one block.
        self._starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._sizes = np.diff(self._starts, append=len(rows))
        self._blocks = blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._first_segments = np.searchsorted(
            terms[self._starts], np.arange(num_terms + 1)
        )

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> SparseVector:
        """Return the top ``k`` rows that share a term with the query vector, and their scores.

        Results are sorted by descending score, with ties broken by ascending row number.
        """
        return next(self.nearest_each([(terms, weights)], k))

    def nearest_each(
        self, queries: Sequence[SparseVector], k: int
    ) -> Iterator[SparseVector]:
        """Yield ``nearest`` for each query, in order, searching in batches to bound memory use."""
        scores_per_query = self._block_count * self._block_size + k
        entry_counts = [
            scores_per_query + self._postings[terms].sum() for terms, _ in queries
        ]
        batch_starts = np.flatnonzero(
            np.diff(np.cumsum(entry_counts) // _BATCH_ENTRIES, prepend=-1)
        )
        for start, stop in pairwise([*batch_starts, len(queries)]):
            yield from self._search(queries[start:stop], k)

    def _search(self, queries: Sequence[SparseVector], k: int) -> list[SparseVector]:
        terms, weights = map(np.concatenate, zip(*queries))
        counts = self._first_segments[terms + 1] - self._first_segments[terms]
        segments = concat_ranges(self._first_segments[terms], counts)
        query_weights = weights.repeat(counts)
        # A cell is the flat index of a (query, block) pair.
        cell_offsets = np.arange(len(queries)) * self._block_count
        cells = cell_offsets.repeat(
            [len(query_terms) for query_terms, _ in queries]
        ).repeat(counts)
        cells += self._blocks[segments]
        # Sum in the same order as the scores, so rounding never puts a bound below a score.
        products = query_weights * self._maxima[segments]
        bounds = np.bincount(cells, products, len(queries) * self._block_count)
        ranked_blocks = np.argsort(-bounds.reshape(len(queries), -1))

        top_k = _TopK(len(queries), k)
        active = np.arange(len(queries))
        start, stop = 0, _INITIAL_BLOCKS
        while True:
            blocks = ranked_blocks[active, start:stop]
            should_scan = bounds[cell_offsets[active, None] + blocks] >= top_k.floors(
                active
            )
            is_active = should_scan.any(axis=1)
            if not is_active.any():
                return top_k.found()
            active = active[is_active]
            blocks = blocks[is_active]
            should_scan = should_scan[is_active]
            slots = np.full(len(bounds), -1)
            slots[(cell_offsets[active, None] + blocks)[should_scan]] = np.flatnonzero(
                should_scan
            )
            selected = np.flatnonzero((slots >= 0)[cells])
            scores = self._scores(
                segments[selected],
                query_weights[selected],
                slots[cells[selected]],
                blocks.size,
            )
            top_k.add(
                active, blocks * self._block_size, scores.reshape(*blocks.shape, -1)
            )
            start, stop = stop, stop * 3

    def _scores(
        self,
        segments: np.ndarray,
        query_weights: np.ndarray,
        slots: np.ndarray,
        slot_count: int,
    ) -> np.ndarray:
        """Compute one block of scores per slot by summing posting weights times query weights."""
        sizes = self._sizes[segments]
        postings = concat_ranges(self._starts[segments], sizes)
        score_indices = (slots * self._block_size).repeat(sizes) + self._places[
            postings
        ]
        products = query_weights.repeat(sizes) * self._weights[postings]
        return np.bincount(score_indices, products, slot_count * self._block_size)


class _TopK:
    """The running top ``k`` rows for each query in a batch. Unfilled entries have a score of 0."""

    _LEAST = np.finfo(np.float64).tiny

    def __init__(self, num_queries: int, k: int):
        self._k = k
        self._rows = np.zeros((num_queries, k), np.int64)
        self._scores = np.zeros((num_queries, k))

    def floors(self, active: np.ndarray) -> np.ndarray:
        """Return each active query's minimum score for entering the top k, as a column vector."""
        return np.maximum(self._scores[active, -1:], self._LEAST)

    def add(
        self, active: np.ndarray, block_starts: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge in scores indexed by (query, block, offset), given the first row of each block."""
        k = self._k
        new_scores = scores.reshape(len(active), -1)
        thresholds = self.floors(active)
        if new_scores.shape[1] > k:
            # For queries with fewer than k matches, filter by the k-th new score to sort fewer rows.
            unfilled = np.flatnonzero(thresholds == self._LEAST)
            thresholds[unfilled] = np.maximum(
                np.partition(new_scores[unfilled], -k)[:, -k, None], self._LEAST
            )
        candidates = np.flatnonzero(new_scores >= thresholds)
        queries, blocks, offsets = np.unravel_index(candidates, scores.shape)

        query_indices = np.append(active.repeat(k), active[queries])
        rows = np.append(self._rows[active], block_starts[queries, blocks] + offsets)
        scores = np.append(self._scores[active], new_scores.take(candidates))
        order = np.lexsort((rows, -scores, query_indices))
        top_k = order[positions_within_runs(query_indices[order]) < k].reshape(-1, k)
        self._rows[active], self._scores[active] = rows[top_k], scores[top_k]

    def found(self) -> list[SparseVector]:
        """Return each query's matching rows and scores, sorted by descending score."""
        counts = np.count_nonzero(self._scores, axis=1)
        return [
            (rows[:n], scores[:n])
            for rows, scores, n in zip(self._rows, self._scores, counts)
        ]
