"""Blocking keys and distance verification for a filter-and-verify edit-distance join."""

from dataclasses import dataclass
from itertools import product

import numpy as np

from starmart.llm.support.arrays import mix, slice_by_cost
from starmart.llm.support.words import CodePointBatch, SpanHasher

# The widest band that fits in one 64-bit lane alongside a match counter.
MAX_EDITS = 15

_LENGTH_CLASS_BITS = 4
_MAX_PIECES, _LEAST_PIECE = 16, 4
_MAX_CELLS_PER_BATCH = 1 << 19

# Sentinels outside the Unicode range, used as left and right padding.
_BEFORE, _AFTER = 0x110000, 0x110001


@dataclass(frozen=True)
class EditRule:
    """Allows one edit per ``chars_per_edit`` characters of the shorter string, up to ``max_edits``.

    An edit inserts, deletes or substitutes one code point.
    """

    max_edits: int = 3
    chars_per_edit: int = 10

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= MAX_EDITS or self.chars_per_edit < 3:
            raise ValueError(
                f"Allow 0 to {MAX_EDITS} edits, and at least 3 characters for each"
            )

    def allowed(self, lengths: np.ndarray) -> np.ndarray:
        """Return the edit threshold for pairs whose shorter string has the given length."""
        return np.minimum(lengths // self.chars_per_edit, self.max_edits)

    def segment_keys(self, strings: CodePointBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return index keys and probe keys, with one row per string. 0 means no key.

        A string with threshold t is split into t + 1 segments. Any match of equal or greater length
        contains some segment i unchanged, with at most i edits before it and t - i after it (Li,
        Deng, Wang and Feng, 2011), so few substrings need probing. Strings of similar length share
        a segment width, and segments are anchored to the nearer end, so one probe covers several
        lengths.
        """
        max_edits = self.max_edits
        indexes = _ProbeIndexes(self, strings)
        shifts = product(range(max_edits + 1), range(-max_edits, max_edits + 1))
        segment_idx, shift = np.array(
            [(i, delta) for i, delta in shifts if abs(delta) <= min(i, max_edits - i)]
        ).T
        segments_after = indexes.threshold - segment_idx
        width = indexes.length // (indexes.threshold + 1)
        end_anchored_offsets = (
            strings.lengths[indexes.owner] - (segments_after + 1) * width
        )
        offsets = np.where(
            segment_idx <= segments_after, segment_idx * width, end_anchored_offsets
        )
        return indexes.keys(
            segment_idx, offsets, shift, width, np.abs(shift) <= segments_after
        )

    def piece_keys(self, strings: CodePointBatch) -> tuple[np.ndarray, np.ndarray]:
        """Like ``segment_keys`` with a finer split: a match contains at least one of any t + 1 pieces."""
        max_edits = self.max_edits
        indexes = _ProbeIndexes(self, strings)
        piece_idx, shift = np.array(
            [*product(range(_MAX_PIECES), range(-max_edits, max_edits + 1))]
        ).T
        num_pieces = np.clip(
            indexes.length // _LEAST_PIECE, indexes.threshold + 1, _MAX_PIECES
        )
        offsets, ends = (
            i * indexes.length // num_pieces for i in (piece_idx, piece_idx + 1)
        )
        is_valid = (piece_idx < num_pieces) & (np.abs(shift) <= indexes.threshold)
        return indexes.keys(-1 - piece_idx, offsets, shift, ends - offsets, is_valid)


class _ProbeIndexes:
    """The indexes each string probes, one per length bucket that could contain a match.

    ``owner``, ``threshold`` and ``length`` (the bucket's minimum length) have one row per probe.
    """

    def __init__(self, rule: EditRule, strings: CodePointBatch) -> None:
        length_diffs = np.arange(rule.max_edits + 1)
        candidate_lengths = np.maximum(strings.lengths[:, None] - length_diffs, 0)
        dropped_bits = np.maximum(
            np.frexp(candidate_lengths)[1] - _LENGTH_CLASS_BITS, 0
        )
        bucket_lengths = candidate_lengths >> dropped_bits << dropped_bits
        thresholds = rule.allowed(candidate_lengths)
        probe_mask = thresholds >= np.maximum(length_diffs, 1)
        probe_mask[:, 1:] &= (np.diff(bucket_lengths) != 0) | (np.diff(thresholds) != 0)
        self._strings, self._probed = strings, probe_mask
        self.owner = np.nonzero(probe_mask)[0][:, None]
        self.threshold = thresholds[probe_mask][:, None]
        self.length = bucket_lengths[probe_mask][:, None]

    def keys(
        self,
        segment_idx: np.ndarray,
        offsets: np.ndarray,
        shift: np.ndarray,
        widths: np.ndarray,
        is_valid: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash the valid substrings into index keys and probe keys.

        A string's index keys are the unshifted keys in its own length bucket.
        """
        strings, starts = self._strings, offsets + shift
        is_valid = (
            is_valid & (starts >= 0) & (starts + widths <= strings.lengths[self.owner])
        )
        starts = strings.starts[self.owner] + starts * is_valid
        content_hashes = SpanHasher(strings.points)(starts, starts + widths * is_valid)
        slot_hashes = mix(
            mix(self.length * (MAX_EDITS + 1) + self.threshold) + mix(segment_idx)
        )
        keys = np.zeros((*self._probed.shape, len(segment_idx)), np.int64)
        keys[self._probed] = (mix(content_hashes + slot_hashes) | 1).view(
            np.int64
        ) * is_valid
        return keys[:, 0, shift == 0], keys.reshape(len(keys), -1)


def banded_edit_distances(
    strings: CodePointBatch, shorter: np.ndarray, longer: np.ndarray, band: int
) -> np.ndarray:
    """Return each pair's edit distance if it is at most ``band``, otherwise a value above ``band``.

    The lengths of a pair must differ by no more than ``band``.
    """
    distances = np.zeros(len(shorter), np.int64)
    length_buckets = np.frexp(strings.lengths[longer])[1]
    for bucket in np.unique(length_buckets):
        bucket_pairs = np.flatnonzero(length_buckets == bucket)
        for batch in slice_by_cost(
            strings.lengths[longer[bucket_pairs]] + 1, _MAX_CELLS_PER_BATCH
        ):
            pairs = bucket_pairs[batch]
            distances[pairs] = _myers_banded_distances(
                strings, shorter[pairs], longer[pairs], band
            )
    return distances


def _myers_banded_distances(
    strings: CodePointBatch, shorter: np.ndarray, longer: np.ndarray, band: int
) -> np.ndarray:
    """Run Myers's bit-vector algorithm on a diagonal band (Hyyro, 2003) for a batch of pairs.

    Each pair occupies a 64-bit lane of one big integer, with one bit per diagonal. Both strings
    get the same padding to reach the batch's common length, which does not change their distance.
    """
    num_columns = int(strings.lengths[shorter].max())
    shorter_points = _gather_padded_code_points(
        strings, shorter, np.arange(num_columns)
    )
    longer_points = _gather_padded_code_points(
        strings, longer, np.arange(-band, num_columns + band)
    )
    matches = np.zeros(shorter_points.shape, np.uint64)
    for diagonal in range(2 * band + 1):
        matches |= (
            shorter_points == longer_points[diagonal : diagonal + num_columns]
        ).astype(np.uint64) << diagonal

    # Standard notation: vp/vn and hp/hn are the positive/negative vertical and horizontal deltas,
    # and d0 marks the cells whose diagonal delta is zero.
    length_diffs = strings.lengths[longer] - strings.lengths[shorter]
    band_mask = _pack_lanes(np.full(len(shorter), (1 << (2 * band + 1)) - 1))
    vn = _pack_lanes(np.full(len(shorter), (1 << band) - 1))
    vp = band_mask ^ vn
    final_diagonal = _pack_lanes(1 << (band + length_diffs))
    packed_counts = 0
    for eq in map(_pack_lanes, matches):
        d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band_mask
        hp, hn = vn | (band_mask ^ (d0 | vp)), d0 & vp
        d0_shifted = (d0 >> 1) & band_mask
        vp = hn | (band_mask ^ (d0_shifted | hp))
        vn = d0_shifted & hp
        packed_counts += d0 & final_diagonal
    zero_delta_counts = np.frombuffer(
        packed_counts.to_bytes(8 * len(shorter), "little"), "<i8"
    )
    return length_diffs + num_columns - (zero_delta_counts >> (band + length_diffs))


def _gather_padded_code_points(
    strings: CodePointBatch, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the code points at ``offsets``, padded out of bounds, with one column per selected string."""
    code_points = strings.points.take(
        strings.starts[indices] + offsets[:, None], mode="clip"
    )
    code_points[offsets[:, None] >= strings.lengths[indices]] = _AFTER
    code_points[offsets < 0] = _BEFORE
    return code_points


def _pack_lanes(values: np.ndarray) -> int:
    return int.from_bytes(values.tobytes(), "little")
