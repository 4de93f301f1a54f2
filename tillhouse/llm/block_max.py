"""Exact nearest-neighbor search over sparse vectors using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.arrays import concat_ranges

# Term ids and their positive weights.
SparseVector = tuple[np.ndarray, np.ndarray]

# Round scores to this many decimals so that floating-point summation order cannot break a tie.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index that stores each term's maximum weight per block of consecutive vectors.

    The more similar adjacent vectors are, the more blocks a search can prune.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_size: int = 64
    ) -> None:
        self.size = len(vectors)
        n_blocks = -(-self.size // block_size)
        rows = np.repeat(
            np.arange(self.size), np.array([len(t) for t, _ in vectors], int)
        )
        terms = np.concatenate([np.empty(0, int), *(terms for terms, _ in vectors)])
        weights = np.concatenate([np.empty(0), *(weights for _, weights in vectors)])

        term_block_ids = terms * n_blocks + rows // block_size
        order = np.argsort(term_block_ids, kind="stable")
        self._rows = rows[order]
        self._weights = weights[order]
        lengths = np.bincount(term_block_ids, minlength=n_terms * n_blocks).astype(
            np.int32
        )
        maxima = np.zeros(n_terms * n_blocks)
        np.maximum.at(maxima, term_block_ids, weights)
        self._starts, self._lengths, self._maxima = (
            values.reshape(n_terms, n_blocks)
            for values in (
                np.cumsum(lengths, dtype=np.int32) - lengths,
                lengths,
                maxima,
            )
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` vectors by positive dot product.

        Ties are broken by the lower index.
        """
        terms, weights = query
        upper_bounds = weights @ self._maxima[terms]
        candidates = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.empty(0, int)
        scores = np.empty(0)
        step = 4
        while len(candidates):
            new_rows, new_scores = self._score(query, candidates[:step])
            rows = np.append(rows, new_rows)
            scores = np.append(scores, new_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            candidates = candidates[step:]
            step = step * 4
            if len(rows) == k:
                candidates = candidates[
                    upper_bounds[candidates] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return rows, scores

    def _score(
        self, query: SparseVector, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        terms, weights = query
        lengths = self._lengths[terms[:, None], blocks]
        postings = concat_ranges(
            self._starts[terms[:, None], blocks].ravel(), lengths.ravel()
        )
        products = self._weights[postings] * np.repeat(weights, lengths.sum(axis=1))
        scores = np.bincount(self._rows[postings], products)
        rows = np.flatnonzero(scores > 0)
        return rows, scores[rows].round(_DECIMALS)
