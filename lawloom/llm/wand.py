"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

Queries are processed in batches, with each step of the algorithm vectorized over all their cursors.
"""

from collections.abc import Iterator

import numpy as np

from lawloom.llm.arrays import run_start_mask

BLOCK_POSTINGS = 32
# Upper bounds and scores are summed in different orders; the tolerance keeps rounding errors from pruning a match.
_NORMALIZED_THRESHOLD = 1 - 1e-7


class BlockMaxIndex:
    """Inverted index of zero-based item ids that stores the maximum weight of each posting list and block.

    Weights are normalized by their item's threshold, so an item matches a query if they sum to at least 1. Each
    posting list ends with a zero-weight sentinel whose item id is ``end``.
    """

    def __init__(
        self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray
    ) -> None:
        self.terms, term_ids = np.unique(terms, return_inverse=True)
        self.end = int(items.max(initial=-1)) + 1
        self._stride = self.end + 1
        keys = np.concatenate(
            [
                term_ids * self._stride + items,
                np.arange(len(self.terms)) * self._stride + self.end,
            ]
        )
        order = np.argsort(keys)
        self._keys, self._weights = (
            keys[order],
            np.pad(weights, (0, len(self.terms)))[order],
        )

        term_ids = self._keys // self._stride
        self._list_starts = np.flatnonzero(run_start_mask(term_ids))
        self._list_max = np.maximum.reduceat(self._weights, self._list_starts)
        block_starts = np.flatnonzero(
            (np.arange(len(term_ids)) - self._list_starts[term_ids]) % BLOCK_POSTINGS
            == 0
        )
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self._block_last = np.maximum.reduceat(self._keys, block_starts)

        self._shift = 60 - len(self.terms).bit_length()
        self._maybe_known = np.zeros(1 << (64 - self._shift), bool)
        self._maybe_known[self.terms >> self._shift] = True

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the ``terms`` (uint64 hashes) found in the index."""
        positions = np.flatnonzero(
            self._maybe_known[(terms >> self._shift).view(np.int64)]
        )
        term_ids = np.minimum(
            np.searchsorted(self.terms, terms[positions]), len(self.terms) - 1
        )
        found = self.terms[term_ids] == terms[positions]
        return positions[found], term_ids[found]

    def search(
        self, queries: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, item, score) for every score of at least 1. Input (query, term id) pairs must be distinct."""
        cursors = self._list_starts[term_ids]
        while len(cursors):
            order = np.argsort(
                queries * self._stride + self._keys[cursors] % self._stride,
                kind="stable",
            )
            queries, cursors = queries[order], cursors[order]
            pivots = self._pivots(queries, cursors)
            active = (pivots < self.end) & (
                self._keys[cursors] % self._stride < self.end
            )
            queries = queries[active]
            cursors = cursors[active]
            pivots = pivots[active]

            offsets, group_ids = _group_cursors_by_query(queries)
            cursors = self._advanced(cursors, pivots, offsets, group_ids)
            on_pivot = self._keys[cursors] % self._stride == pivots
            scores = np.add.reduceat(self._weights[cursors] * on_pivot, offsets)
            hits = offsets[scores >= 1]
            yield from zip(
                queries[hits].tolist(),
                pivots[hits].tolist(),
                scores[scores >= 1].tolist(),
                strict=True,
            )
            cursors = cursors + on_pivot

    def _pivots(self, queries: np.ndarray, cursors: np.ndarray) -> np.ndarray:
        """Return each cursor's pivot: the first item where its query's cumulative upper bound reaches the threshold."""
        offsets, group_ids = _group_cursors_by_query(queries)
        term_ids, items = np.divmod(self._keys[cursors], self._stride)
        upper_bounds = self._list_max[term_ids]
        cumulative = np.cumsum(upper_bounds)
        cumulative -= (cumulative - upper_bounds)[offsets][group_ids]
        return np.minimum.reduceat(
            np.where(cumulative >= _NORMALIZED_THRESHOLD, items, self.end), offsets
        )[group_ids]

    def _advanced(
        self,
        cursors: np.ndarray,
        pivots: np.ndarray,
        offsets: np.ndarray,
        group_ids: np.ndarray,
    ) -> np.ndarray:
        """Advance cursors to the pivot, or to the next candidate if the block-max bound is below the threshold."""
        term_ids, items = np.divmod(self._keys[cursors], self._stride)
        past_pivot = items > pivots
        blocks = np.searchsorted(self._block_last, term_ids * self._stride + pivots)
        can_match = (
            np.add.reduceat(np.where(past_pivot, 0, self._block_max[blocks]), offsets)
            >= _NORMALIZED_THRESHOLD
        )
        next_candidates = np.minimum.reduceat(
            np.where(past_pivot, items, self._block_last[blocks] % self._stride + 1),
            offsets,
        )
        targets = np.where(
            can_match[group_ids],
            pivots,
            np.minimum(next_candidates, self.end)[group_ids],
        )
        return np.maximum(
            cursors, np.searchsorted(self._keys, term_ids * self._stride + targets)
        )


def _group_cursors_by_query(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each query's cursors and the group id of each cursor."""
    is_group_start = run_start_mask(queries)
    return np.flatnonzero(is_group_start), np.cumsum(is_group_start) - 1
