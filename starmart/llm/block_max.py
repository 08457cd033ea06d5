"""Exact top-k inner product search over sparse vectors, using a block-max inverted index."""

import numpy as np

# Small blocks contain few terms, which keeps their upper bounds tight.
BLOCK_SIZE = 16

# Block maxima are quantized to one byte, rounding up to one of this many levels.
_QUANTIZATION_LEVELS = 255

# Floating-point sums depend on summation order; this tolerance keeps ties from being pruned.
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Inverted index with postings split into blocks of examples, each storing its maximum weight.

    The dot product of the query weights and the block maxima is an upper bound on the score of any
    example in a block. Blocks with the highest bounds are scored first, then only those that could
    still enter the top k (Ding and Suel, 2011; Mallia, Suel and Tonellotto, 2024). Weights must be
    positive.
    """

    def __init__(
        self,
        examples: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ) -> None:
        self._examples, positions = _cluster_by_top_term(examples, terms, weights)
        self._blocks = len(self._examples) // BLOCK_SIZE + 1
        term_block_ids = terms.astype(np.int64) * self._blocks + positions // BLOCK_SIZE
        order = np.argsort(term_block_ids, kind="stable")
        self._places = positions[order]
        self._weights = weights[order]
        posting_counts = np.bincount(
            term_block_ids + 1, minlength=term_count * self._blocks + 1
        )
        self._starts = np.cumsum(posting_counts, dtype=np.int32)
        self._step = weights.max(initial=1) / _QUANTIZATION_LEVELS
        self._maxima = np.zeros((term_count, self._blocks), np.uint8)
        quantized = np.minimum(
            np.ceil(weights / self._step), _QUANTIZATION_LEVELS
        ).astype(np.uint8)
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, quantized)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` examples sharing a query term, and their scores. Ties go to the lower ID."""
        upper_bounds = (weights * self._step) @ self._maxima[terms].astype(np.float64)
        top_blocks = np.argpartition(-upper_bounds, min(k, self._blocks - 1))[:k]
        scores = self._score(terms, weights, top_blocks)

        hit_scores = scores[scores > 0]
        threshold = (
            np.partition(hit_scores, -k)[-k] * (1 - _ROUNDING_TOLERANCE)
            if len(hit_scores) >= k
            else 0
        )
        upper_bounds[top_blocks] = 0
        scores = scores + self._score(
            terms, weights, np.flatnonzero(upper_bounds > threshold)
        )

        candidates = np.flatnonzero(scores > threshold)
        top_k = candidates[
            np.lexsort([self._examples[candidates], -scores[candidates]])[:k]
        ]
        return self._examples[top_k], scores[top_k]

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Return the inner product for every example in ``blocks``, and 0 for all others.

        Postings of adjacent blocks are contiguous, so they are read as a single run.
        """
        block_mask = np.zeros(self._blocks + 2, bool)
        block_mask[blocks + 1] = True
        run_boundaries = np.flatnonzero(block_mask[1:] != block_mask[:-1])
        offsets = self._starts[terms[:, None] * np.int64(self._blocks) + run_boundaries]
        starts = offsets[:, 0::2].reshape(-1)
        sizes = offsets[:, 1::2] - offsets[:, 0::2]
        run_lengths = sizes.reshape(-1)
        postings = np.repeat(
            starts - (np.cumsum(run_lengths) - run_lengths), run_lengths
        )
        postings += np.arange(len(postings))
        products = np.repeat(weights, sizes.sum(axis=1)) * self._weights[postings]
        return np.bincount(self._places[postings], products, len(self._examples))


def _cluster_by_top_term(
    examples: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the examples sorted by highest-weight term, and each posting's position in that order."""
    by_weight_desc = np.argsort(-weights, kind="stable")
    unique_examples, top_term_idx = np.unique(
        examples[by_weight_desc], return_index=True
    )
    order = np.argsort(
        terms[by_weight_desc[top_term_idx]] * np.int64(len(weights)) + top_term_idx
    )
    return (
        unique_examples[order],
        np.argsort(order)[np.searchsorted(unique_examples, examples)],
    )
