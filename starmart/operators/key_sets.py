"""Test rows for membership in a set of keys without shuffling those rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart.operators.joins import join_many_to_one

# Maximum number of blocks to broadcast, at about 120 bytes each. Covers up to 256 million IDs.
MAX_BROADCAST_BLOCKS = 500_000

# A block is a bitmap of 2^9 consecutive IDs, stored as bigint words of 2^6 bits.
_BLOCK_SHIFT = 9
_WORD_SHIFT = 6
_WORDS_PER_BLOCK = 1 << (_BLOCK_SHIFT - _WORD_SHIFT)


class KeySet:
    """The set of ``key`` values in a DataFrame, which must not change while the set is in use.

    Integer keys are packed into exact bitmaps, which are counted and broadcast if small enough.
    Keys that are non-integer, too numerous or too sparse fall back to a regular join with the same
    result. Null is never a member. Rows must also match on any columns listed in ``per``.
    """

    def __init__(self, rows: DataFrame, key: str, per: Sequence[str] = ()) -> None:
        self._key = key
        self._per = per
        self._keys = rows.select(key, *per).where(F.isnotnull(key))
        self._bitmaps = None
        key_bounds = [F.min(key).alias("_least"), F.max(key).alias("_greatest")]
        if self._is_integer_in(rows):
            block_id, word_index, bit_index = _bitmap_position(key)
            blocks = self._keys.groupBy(block_id.alias("_block"), *per)
            stats_df = blocks.agg(*key_bounds).agg(
                F.min("_least"), F.max("_greatest"), F.count("*")
            )
            min_key, max_key, block_count = stats_df.first()
            if block_count <= MAX_BROADCAST_BLOCKS:
                bit_mask = F.call_function(
                    "shiftleft", F.lit(1).cast("bigint"), bit_index
                )
                words = [
                    F.bit_or(F.when(word_index == i, bit_mask))
                    for i in range(_WORDS_PER_BLOCK)
                ]
                self._bitmaps = F.broadcast(blocks.agg(F.array(*words).alias("_bits")))
        else:
            min_key, max_key = self._keys.agg(*key_bounds).first()
        self._range = None if min_key is None else F.col(key).between(min_key, max_key)

    def is_broadcast_to(self, rows: DataFrame) -> bool:
        """Return whether ``rows`` can be matched with broadcast bitmaps, avoiding a shuffle."""
        return self._bitmaps is not None and self._is_integer_in(rows)

    def mark(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add ``flag_column``, which is true if the row's key is in the set and false otherwise."""
        if self._range is None:
            return rows.withColumn(flag_column, F.lit(False))
        if self.is_broadcast_to(rows):
            block_id, word_index, bit_index = _bitmap_position(self._key)
            with_block_df = rows.withColumn("_block", block_id)
            joined_df = with_block_df.join(
                self._bitmaps, ["_block", *self._per], "left"
            )
            is_member = F.getbit(F.get("_bits", word_index), bit_index).eqNullSafe(1)
        else:
            members_df = self._keys.distinct().withColumn(flag_column, F.lit(True))
            joined_df = join_many_to_one(rows, members_df, [self._key, *self._per])
            is_member = F.isnotnull(flag_column)
        return joined_df.select(*rows.columns, is_member.alias(flag_column))

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, limiting the scan to the set's key range."""
        in_range_df = rows.where(F.lit(False) if self._range is None else self._range)
        return self.mark(in_range_df, "_in_set").where("_in_set").drop("_in_set")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self.mark(rows, "_in_set").where("NOT _in_set").drop("_in_set")

    def _is_integer_in(self, rows: DataFrame) -> bool:
        return isinstance(rows.select(self._key).schema[0].dataType, IntegralType)


def _bitmap_position(key: str) -> tuple[Column, Column, Column]:
    """Return a key's block ID, word index within the block and bit index within the word."""
    value = F.col(key).cast("bigint")
    word_index = F.shiftright(value, _WORD_SHIFT).bitwiseAND(_WORDS_PER_BLOCK - 1)
    bit_index = value.bitwiseAND((1 << _WORD_SHIFT) - 1)
    return (
        F.shiftright(value, _BLOCK_SHIFT),
        word_index.cast("int"),
        bit_index.cast("int"),
    )
