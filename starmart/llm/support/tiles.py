"""Pairwise comparison of bucket members in tiles of bounded size, regardless of bucket size.

Each bucket is split into a grid: active members are hashed to rows and all members to columns. A
tile is one grid cell, so each (active member, any member) pair occurs in exactly one tile. A
typical bucket fits in a single tile, while a skewed one is spread over as many tasks as needed.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.support.arrays import enumerate_runs, slice_by_cost
from starmart.llm.support.batches import map_batches, rebatch_by_group
from starmart.llm.support.skew import salted_join, aggregate_with_salts

_BYTES_PER_LOAD_UNIT = 4096
_MAX_PAIRS_PER_BATCH = 1 << 16

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def estimate_load(size_in_bytes: Column, tile_side: int) -> Column:
    """Estimate how many tile slots a member occupies, so that tiles are also bounded in bytes."""
    return F.least(
        F.floor(size_in_bytes / _BYTES_PER_LOAD_UNIT) + 1, F.lit(tile_side)
    ).cast("int")


def with_bucket_loads(members: DataFrame) -> DataFrame:
    """Add the bucket's ``load`` and ``active_load`` to members (bucket, node, active, own_load).

    Buckets without an active member have no pairs and are dropped. Scans ``members`` twice.
    """
    active_load = F.sum(F.when(F.col("active"), F.col("own_load")))
    loads = aggregate_with_salts(
        members, ["bucket"], "node", load=F.sum("own_load"), active_load=active_load
    )
    return salted_join(
        members, loads.where(F.col("active_load") > 0), ["bucket"], "node"
    )


def assign_block(num_blocks: Column | str) -> Column:
    """Hash each ``node`` to one of ``num_blocks`` blocks, independently for each ``bucket``."""
    return F.pmod(F.xxhash64("bucket", "node"), num_blocks)


def replicate_to_tiles(members: DataFrame, tile_side: int) -> DataFrame:
    """Replicate each member to every ``tile`` where it is on the ``left`` or ``right`` side.

    ``members`` must be the output of ``with_bucket_loads``. Extra columns are passed through.
    """
    num_rows, num_cols = (
        F.ceil(F.col(load) / tile_side) for load in ("active_load", "load")
    )
    row = assign_block(num_rows)
    col = assign_block(num_cols)
    tile = F.col("tile")
    col_tiles = F.sequence(col, col + (num_rows - 1) * num_cols, num_cols)
    row_tiles = F.sequence(row * num_cols, row * num_cols + num_cols - 1)
    member_tiles = F.when(
        F.col("active"), F.array_union(row_tiles, col_tiles)
    ).otherwise(col_tiles)
    side_flags = {
        "left": F.col("active")
        & tile.between(row * num_cols, row * num_cols + num_cols - 1),
        "right": tile % num_cols == col,
    }
    tiled = members.withColumn("tile", F.explode(member_tiles)).withColumns(side_flags)
    return tiled.drop("active", "own_load", "load", "active_load")


def compare_in_tiles(
    tiled: DataFrame,
    compare: Callable[[pa.RecordBatch, PairBatches], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``compare`` with each batch of complete tiles and the row indices of its pairs."""

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tile_ids in rebatch_by_group(batches, ["bucket", "tile"]):
            yield from compare(batch, _generate_pairs(batch, tile_ids))

    partitioned = tiled.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile"
    )
    return map_batches(partitioned, compare_partition, schema)


def _generate_pairs(batch: pa.RecordBatch, tile_ids: np.ndarray) -> PairBatches:
    left_rows, right_rows = (
        np.flatnonzero(batch[side].to_numpy(False)) for side in ("left", "right")
    )
    right_starts = np.searchsorted(tile_ids[right_rows], tile_ids[left_rows])
    pair_counts = (
        np.searchsorted(tile_ids[right_rows], tile_ids[left_rows], "right")
        - right_starts
    )
    for chunk in slice_by_cost(pair_counts, _MAX_PAIRS_PER_BATCH):
        left_idx, offsets = enumerate_runs(pair_counts[chunk])
        yield left_rows[chunk][left_idx], right_rows[
            right_starts[chunk][left_idx] + offsets
        ]
