"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

All posting lists are split into blocks at the same entry IDs, and each block stores its maximum
weight. A query skips blocks whose score upper bound is below the threshold. In the remaining
blocks, cursors advance from pivot to pivot using the block maxima as upper bounds. Each step is
vectorized across all queries in a batch.
"""

from collections.abc import Iterator

import numpy as np

from takerflow.llm.batches import (
    iter_bounded_slices,
    offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)

BLOCK_ENTRIES = 8
# An entry's lowest-weight postings, totalling at most this fraction of the threshold, do not
# generate candidate blocks.
LOW_IMPACT_FRACTION = 0.3
MAX_CURSORS_PER_BATCH = 1 << 19
# Tolerance so that floating-point rounding never drops an entry scoring exactly the threshold.
_EPSILON = 1e-9


class BlockMaxIndex:
    """Finds all entries whose weights for a query's terms sum to at least the threshold."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        threshold: float,
    ):
        """Build the index from postings with zero-based term and entry IDs and positive weights."""
        self._threshold = threshold - _EPSILON
        self._n_blocks = entries.max() // BLOCK_ENTRIES + 1
        self._span = self._n_blocks * BLOCK_ENTRIES
        order = np.lexsort((entries, terms))
        terms = terms[order].astype(np.int64)
        entries = entries[order]
        weights = weights[order]
        # A sentinel posting after the last term keeps cursors in bounds.
        self._postings = np.append(
            terms * self._span + entries, (terms[-1] + 1) * self._span
        )
        self._weights = weights

        block_starts = run_starts(self._postings[:-1] // BLOCK_ENTRIES)
        block_sizes = np.diff(block_starts, append=len(terms))
        self._maxima = np.repeat(
            np.maximum.reduceat(weights, block_starts), block_sizes
        )

        # Frequent terms occur in every block and would make all blocks candidates for any query.
        # Their weights are low, so they are added to each block's upper bound up front instead.
        by_weight = np.lexsort((weights, entries))
        cum_weights = _grouped_cumsum(weights[by_weight], entries[by_weight])[
            np.argsort(by_weight)
        ]
        is_low_impact = cum_weights <= LOW_IMPACT_FRACTION * threshold
        low_impact_sums = np.bincount(
            entries[is_low_impact], weights[is_low_impact], self._span
        )
        self._granted = low_impact_sums.reshape(-1, BLOCK_ENTRIES).max(axis=1)
        high_impact_maxima = np.maximum.reduceat(
            np.where(is_low_impact, 0.0, weights), block_starts
        )
        high_impact_starts = block_starts[high_impact_maxima > 0]
        self._heavy_maxima = high_impact_maxima[high_impact_maxima > 0]
        self._heavy_blocks = entries[high_impact_starts] // BLOCK_ENTRIES
        self._heavy_bounds = offsets(
            np.bincount(terms[high_impact_starts], minlength=terms[-1] + 1)
        )

    def search(
        self, terms: np.ndarray, query_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, entry, score)`` for every match that reaches the threshold.

        The distinct terms of query ``i`` are ``terms[query_offsets[i]:query_offsets[i + 1]]``.
        """
        n_terms = np.diff(query_offsets)
        n_blocks = np.diff(self._heavy_bounds)[terms]
        for query_slice in iter_bounded_slices(
            np.diff(offsets(n_blocks)[query_offsets]), MAX_CURSORS_PER_BATCH
        ):
            term_slice = slice(
                query_offsets[query_slice.start], query_offsets[query_slice.stop]
            )
            term_queries = query_slice.start + segment_ids(n_terms[query_slice])
            queries, blocks = self._promising_blocks(
                term_queries, terms[term_slice], n_blocks[term_slice]
            )
            for pair_slice in iter_bounded_slices(
                n_terms[queries], MAX_CURSORS_PER_BATCH
            ):
                sizes = n_terms[queries[pair_slice]]
                query_terms = terms[
                    concat_ranges(query_offsets[queries[pair_slice]], sizes)
                ]
                for pair_id, entry, score in self._walk(
                    segment_ids(sizes), query_terms, blocks[pair_slice]
                ):
                    yield queries[pair_slice][pair_id].item(), entry, score

    def _promising_blocks(
        self, queries: np.ndarray, terms: np.ndarray, n_blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, block) pairs whose score upper bound reaches the threshold."""
        high_impact_idx = concat_ranges(self._heavy_bounds[terms], n_blocks)
        pair_keys = (
            np.repeat(queries, n_blocks) * self._n_blocks
            + self._heavy_blocks[high_impact_idx]
        )
        pair_keys, pair_ids = np.unique(pair_keys, return_inverse=True)
        queries, blocks = np.divmod(pair_keys, self._n_blocks)
        upper_bounds = (
            np.bincount(pair_ids, self._heavy_maxima[high_impact_idx])
            + self._granted[blocks]
        )
        return (
            queries[upper_bounds >= self._threshold],
            blocks[upper_bounds >= self._threshold],
        )

    def _walk(
        self, pair_ids: np.ndarray, terms: np.ndarray, blocks: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND on each (query, block) pair, with one cursor per query term."""
        targets = blocks[pair_ids] * BLOCK_ENTRIES
        while len(pair_ids):
            cursors = np.searchsorted(self._postings, terms * self._span + targets)
            entries = self._postings[cursors] - terms * self._span
            in_block = np.flatnonzero(entries // BLOCK_ENTRIES == blocks[pair_ids])
            order = in_block[np.lexsort((entries[in_block], pair_ids[in_block]))]
            pair_ids = pair_ids[order]
            terms = terms[order]
            entries = entries[order]
            cursors = cursors[order]

            # The pivot is the first entry where the cumulative upper bound reaches the threshold.
            candidate_idx = np.flatnonzero(
                _grouped_cumsum(self._maxima[cursors], pair_ids) >= self._threshold
            )
            pivot_idx = candidate_idx[run_starts(pair_ids[candidate_idx])]
            pivots = np.full(len(blocks), -1)
            pivots[pair_ids[pivot_idx]] = entries[pivot_idx]
            has_lagging_cursor = (
                np.bincount(pair_ids, entries < pivots[pair_ids], len(blocks)) > 0
            )

            is_scored = (entries == pivots[pair_ids]) & ~has_lagging_cursor[pair_ids]
            scores = np.bincount(
                pair_ids[is_scored], self._weights[cursors[is_scored]], len(blocks)
            )
            matches = np.flatnonzero(scores >= self._threshold)
            yield from zip(
                matches.tolist(), pivots[matches].tolist(), scores[matches].tolist()
            )

            is_active = pivots[pair_ids] >= 0
            targets = np.maximum(entries + is_scored, pivots[pair_ids])[is_active]
            pair_ids = pair_ids[is_active]
            terms = terms[is_active]


def _grouped_cumsum(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return cumulative sums that reset whenever the group ID changes."""
    sums = np.cumsum(values)
    starts = run_starts(groups)
    return sums - np.repeat(
        (sums - values)[starts], np.diff(starts, append=len(values))
    )
