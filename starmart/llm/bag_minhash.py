"""Word shingle multisets (bags) and their BagMinHash signatures (Ertl, 2018)."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from starmart.llm.support.arrays import (
    GOLDEN_RATIO_64,
    compute_group_offsets,
    enumerate_runs,
    mix,
)
from starmart.llm.support.words import CodePointBatch, SpanHasher

_HALF = 1 << 32


@dataclass(frozen=True)
class ShingleBags:
    """Distinct shingle hashes and their frequencies for each text in a batch."""

    count: int
    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> Self:
        """Shingle each text. A text with too few words yields one shingle, or none if it has no words."""
        words = CodePointBatch.of(texts).words()
        word_offsets = compute_group_offsets(words.owners, len(texts))
        word_counts = np.diff(word_offsets)
        text_ids, positions = enumerate_runs(
            np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        )
        starts = word_offsets[text_ids] + positions
        ends = np.minimum(starts + shingle_words, word_offsets[text_ids + 1])
        shingles = SpanHasher(words.hashes)(starts, ends)
        for start, end in pairwise(
            compute_group_offsets(text_ids, len(texts)).tolist()
        ):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
        first_idx = np.flatnonzero(is_first)
        return cls(
            len(texts),
            text_ids[first_idx],
            shingles[first_idx],
            np.diff(first_idx, append=len(is_first)),
        )

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand the bags into sets with one hash per occurrence, as text indices and hashes.

        The Jaccard similarity of these sets equals the weighted Jaccard similarity of the bags.
        """
        shingle_idx, occurrence_idx = enumerate_runs(self.weights)
        return (
            self.owners[shingle_idx],
            self.shingles[shingle_idx]
            + occurrence_idx.view(np.uint64) * GOLDEN_RATIO_64,
        )

    def signatures(self, size: int) -> np.ndarray:
        """Return one signature per bag, where P(two slots match) is the weighted Jaccard similarity.

        Weights are discretized into levels 1, 2, 3, etc. Each level of a shingle generates points
        at rate 1, each assigned to a random slot, and a slot keeps the minimum arrival time over
        all levels up to the shingle's weight. Levels are grouped into bands that double in width.
        Each band runs as one Poisson process whose points then sample their level, so the cost is
        logarithmic in the weight. A process stops once its time exceeds every slot of its bag.
        """
        shingle_idx, band = enumerate_runs(np.frexp(self.weights - 1)[1] + 1)
        levels_below = (1 << band) >> 1
        rate = np.maximum(levels_below, 1)
        level_limits = (self.weights[shingle_idx] - levels_below) * (_HALF / rate)
        seeds = mix(self.shingles[shingle_idx] + band.view(np.uint64))
        bag_ids = self.owners[shingle_idx]

        min_times = np.full((self.count, size), np.inf)
        active = np.arange(len(seeds))
        elapsed = np.zeros(len(seeds))
        num_draws = 0
        while len(active):
            draw_ids = np.arange(
                num_draws, num_draws + 1 + num_draws // 3, dtype=np.uint64
            )
            random_bits = mix(seeds[active] + draw_ids[:, None] * GOLDEN_RATIO_64)
            intervals = np.log(_HALF / ((random_bits >> 32).view(np.int64) + 0.5))
            times = elapsed + np.cumsum(intervals, axis=0) / rate[active]
            scaled = (random_bits.view(np.int64) & (_HALF - 1)) * size
            slots, levels = scaled >> 32, scaled & (_HALF - 1)
            accepted_times = np.where(levels < level_limits[active], times, np.inf)
            slots += bag_ids[active] * size
            np.minimum.at(
                min_times.reshape(-1), slots.reshape(-1), accepted_times.reshape(-1)
            )
            still_active = times[-1] < min_times.max(axis=1)[bag_ids[active]]
            active = active[still_active]
            elapsed = times[-1][still_active]
            num_draws = num_draws + len(draw_ids)
        # Round to float32 to drop the low-order bits, where log() may differ across platforms.
        return min_times.astype(np.float32).view(np.uint32)


def weighted_jaccard(first: pa.Array, second: pa.Array, shingle_words: int) -> pa.Array:
    """Return sum(min count) / sum(max count) over the shingles of each pair of texts."""

    def build_occurrence_sets(texts: pa.Array) -> list[np.ndarray]:
        text_ids, hashes = ShingleBags.of(texts, shingle_words).occurrences()
        return np.split(hashes, compute_group_offsets(text_ids, len(texts))[1:-1])

    def jaccard(left: np.ndarray, right: np.ndarray) -> float:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return intersection_size / max(len(left) + len(right) - intersection_size, 1)

    return pa.array(
        map(jaccard, build_occurrence_sets(first), build_occurrence_sets(second)),
        pa.float64(),
    )
