"""Vectorised hashing, and helpers for ragged arrays stored as flat values with group ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed unsigned 64-bit hashes. The mapping is one-to-one."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )


def compute_group_offsets(group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    """Return each group's start offset in sorted ``group_ids``, then the last group's end."""
    return np.searchsorted(group_ids, np.arange(num_groups + 1))


def to_list_array(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Collect ``values`` into one Arrow list per group. ``group_ids`` must be sorted."""
    return pa.ListArray.from_arrays(
        compute_group_offsets(group_ids, num_groups).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``max_cost``; an oversized item gets its own."""
    cumulative_cost = np.concatenate([[0], np.cumsum(costs)])
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_cost, cumulative_cost[start] + max_cost, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_keys``, and their positions there."""
    if not len(sorted_keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    matches = np.flatnonzero(sorted_keys[positions] == values)
    return matches, positions[matches]


def build_parity_sketches(
    hashes: np.ndarray, group_ids: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return the concatenated odd sketches of each group's hashes, ``widths[i]`` 64-bit words each.

    Every element flips one bit, so the Hamming distance between two sketches of equal width is at
    most the size of their multisets' symmetric difference (Mitzenmacher, Pagh and Pham, 2014).
    Widths must be powers of two.
    """
    num_bits = widths.astype(np.int64) * 64
    bit_positions = (np.cumsum(num_bits) - num_bits)[group_ids] + (
        hashes.view(np.int64) & (num_bits - 1)[group_ids]
    )
    parity = np.bincount(bit_positions, minlength=num_bits.sum()).astype(np.uint8) & 1
    return np.packbits(parity, bitorder="little").view(np.uint64)
