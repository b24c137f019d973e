"""Exact top-k search over sparse non-negative vectors, using a block-max inverted index."""

from itertools import pairwise

import numpy as np

from tabflow.llm.arrays import lengths_to_offsets, concat_ranges, run_boundaries

BLOCK_ITEMS = 128


class BlockMaxIndex:
    """Inverted index with posting lists split into block-aligned segments, each with a max weight.

    The dot product of the query weights and a block's max weights is an upper bound on any score in
    that block. Blocks are scored in descending order of upper bound, until no remaining block can
    reach the k-th best score.
    """

    def __init__(
        self, items: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        order = np.lexsort([items, terms])
        self._n_items = items.max(initial=-1) + 1
        self._items = items[order].astype(np.int32)
        self._weights = weights[order]
        terms = terms[order].astype(np.int64)
        blocks = self._items // BLOCK_ITEMS
        boundaries = run_boundaries(terms << 32 | blocks)
        self._starts = boundaries[:-1]
        self._lengths = np.diff(boundaries)
        self._blocks = blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._pieces_per_term = np.bincount(terms[self._starts], minlength=n_terms)
        self._first_piece = lengths_to_offsets(self._pieces_per_term)

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k items and scores by positive dot product, breaking ties by lowest id."""
        segments = concat_ranges(self._first_piece[terms], self._pieces_per_term[terms])
        query_weights = np.repeat(weights, self._pieces_per_term[terms])
        upper_bounds = np.bincount(
            self._blocks[segments], query_weights * self._maxima[segments]
        )
        block_order = np.argsort(-upper_bounds)
        block_ranks = np.argsort(block_order)[self._blocks[segments]]
        items, scores = np.zeros(0, np.int32), np.zeros(0)
        n_scored_blocks = 0
        n_candidate_blocks = np.count_nonzero(upper_bounds)
        while n_scored_blocks < n_candidate_blocks:
            end = min(4 * n_scored_blocks + 2, n_candidate_blocks)
            in_batch = (block_ranks >= n_scored_blocks) & (block_ranks < end)
            new_items, new_scores = self._scores(
                segments[in_batch], query_weights[in_batch]
            )
            items = np.concatenate([items, new_items])
            scores = np.concatenate([scores, new_scores])
            top_indices = np.lexsort([items, -scores])[:k]
            items = items[top_indices]
            scores = scores[top_indices]
            n_scored_blocks = end
            if len(items) == k:
                n_candidate_blocks = np.count_nonzero(upper_bounds >= scores[-1])
        return items, scores

    def top_of_each(
        self, query_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run ``top`` on a flattened query batch. Returns zero-padded item and score matrices."""
        boundaries = run_boundaries(query_ids)
        first_row_by_query = {}
        scores = np.zeros((len(boundaries) - 1, min(k, self._n_items)))
        items = np.zeros(scores.shape, np.int32)
        for row, (start, end) in enumerate(pairwise(boundaries)):
            query = terms[start:end], weights[start:end]
            first_row = first_row_by_query.setdefault(
                b"".join(part.tobytes() for part in query), row
            )
            top_items, top_scores = (
                self.top(*query, k)
                if first_row == row
                else (items[first_row], scores[first_row])
            )
            items[row, : len(top_items)], scores[row, : len(top_items)] = (
                top_items,
                top_scores,
            )
        return items, scores

    def _scores(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = concat_ranges(self._starts[segments], self._lengths[segments])
        items, item_indices = np.unique(self._items[postings], return_inverse=True)
        products = (
            np.repeat(query_weights, self._lengths[segments]) * self._weights[postings]
        )
        return items, np.bincount(item_indices, products)
