"""Lookups and uniqueness checks on integer IDs, packed into bitmaps to reduce shuffling."""

from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Maximum size of a broadcast map. Covers up to seven million IDs.
MAX_MAP_BYTES = 64 << 20
_BYTES_PER_ID = 8
_BYTES_PER_WORD = 80

# A word is a bigint bitmap of 2^6 consecutive IDs.
_WORD_SHIFT = 6


class KeyMap:
    """An exact map from integer IDs to integers, broadcast at a fraction of the table's size.

    Each bitmap word is stored with an ordered array of values for only the IDs that are present.
    """

    def __init__(self, words: DataFrame) -> None:
        self._words = F.broadcast(words)

    @classmethod
    def pack(cls, lookup_df: DataFrame, key: str, value_column: str) -> Self | None:
        """Build a map from ``key`` to ``value_column``. ``lookup_df`` must not change while in use.

        Return None if either column is non-integer, a key is duplicated or the map is too large.
        """
        if not (_is_integer(lookup_df, key) and _is_integer(lookup_df, value_column)):
            return None
        words = _group_by_word(lookup_df, key)
        word_stats_df = words.agg(
            F.count("*").alias("_ids"), _repeats(key).alias("_repeats")
        )
        size_expr = F.sum(F.col("_ids") * _BYTES_PER_ID + _BYTES_PER_WORD)
        size_bytes, has_duplicates = word_stats_df.agg(
            size_expr, F.bool_or("_repeats")
        ).first()
        if has_duplicates or (size_bytes or 0) > MAX_MAP_BYTES:
            return None
        entries = F.collect_list(
            F.struct(_place(key), F.col(value_column).alias("value"))
        )
        values = F.sort_array(entries, asc=False)["value"]
        return cls(words.agg(_bits(key).alias("_bits"), values.alias("_values")))

    def look_up(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Add the mapped value for each row's ``key`` as column ``name``; null if unmatched."""
        joined_df = rows.withColumn("_word", _word(key)).join(
            self._words, "_word", "left"
        )
        is_matched = (F.col(key) == _as_bigint(key)) & (
            F.getbit("_bits", _place(key)) == 1
        )
        shifted_bits = F.call_function(
            "shiftrightunsigned", F.col("_bits"), _place(key)
        )
        value = F.when(is_matched, F.get("_values", F.bit_count(shifted_bits) - 1))
        return joined_df.select(*rows.columns, value.alias(name))


def may_have_duplicates(rows: DataFrame, *key: str) -> Column:
    """Return a constant column that is false only if ``rows`` has no duplicate non-null ``key``.

    The check is exact for a single integer column and shuffles only the bitmap words. For any
    other key it is always true.
    """
    if len(key) > 1 or not _is_integer(rows, *key):
        return F.lit(True)
    words_df = _group_by_word(rows, *key).agg(_repeats(*key).alias("_repeats"))
    return words_df.agg(F.count_if("_repeats") > 0).scalar()


def _is_integer(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.select(column).schema[0].dataType, IntegralType)


def _group_by_word(rows: DataFrame, key: str) -> GroupedData:
    return rows.where(F.isnotnull(key)).groupBy(_word(key).alias("_word"))


def _as_bigint(key: str) -> Column:
    return F.col(key).try_cast("bigint")


def _word(key: str) -> Column:
    return F.shiftright(_as_bigint(key), _WORD_SHIFT)


def _place(key: str) -> Column:
    return _as_bigint(key).bitwiseAND((1 << _WORD_SHIFT) - 1).cast("int")


def _bits(key: str) -> Column:
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), _place(key)))


def _repeats(key: str) -> Column:
    return F.count("*") > F.bit_count(_bits(key))
