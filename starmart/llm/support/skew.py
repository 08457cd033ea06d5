"""Salted aggregations and joins for skewed keys.

Summaries use map-side aggregation, so a hot key shuffles one row per task. Each summary records
the salts its rows hashed to and is joined back on key and salt. A hot key is spread over 64 tasks,
which adaptive query execution may split further, while a rare key is not replicated at all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One salt per bit of the bigint ``salts`` bitmask.
NUM_SALTS = 64

# Maximum size of a broadcast Bloom filter in 64-bit words, and the target number of keys per word.
MAX_BLOOM_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 2


def aggregate_with_salts(
    rows: DataFrame, keys: Sequence[str], spread_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Aggregate ``rows`` by ``keys``, adding the ``salts`` bitmask that ``salted_join`` needs."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.groupBy(*keys).agg(
        F.bit_or(_bit_mask(_salt(spread_by))).alias("salts"), *agg_exprs
    )


def salted_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to their ``aggregate_with_salts`` summary on key and salt.

    The summary may have been filtered or given extra columns since it was aggregated.
    """
    salts = F.col("salts")
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)), lambda s: F.getbit(salts, s) == 1
    )
    single_salt = F.array(F.length(F.bin(salts)) - 1)
    salted_summary = summary.withColumn(
        "salt",
        F.explode(F.when(F.bit_count(salts) == 1, single_salt).otherwise(used_salts)),
    )
    salted_rows = rows.withColumn("salt", _salt(spread_by))
    return salted_rows.join(salted_summary.drop("salts"), [*keys, "salt"], how).drop(
        "salt"
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to every row, like a window function. Reads ``rows`` twice."""
    return salted_join(
        rows, aggregate_with_salts(rows, keys, spread_by, **aggregates), keys, spread_by
    )


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key. Reads ``rows`` twice."""
    lookup_with_salts = aggregate_with_salts(rows, keys, spread_by).join(
        lookup, list(keys)
    )
    return salted_join(rows, lookup_with_salts, keys, spread_by, how)


def bloom_prefilter(rows: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Drop most ``rows`` whose ``key`` is not in ``build_side``, to reduce a join's shuffle.

    Matching rows are never dropped. The broadcast Bloom filter has at most
    ``MAX_BLOOM_FILTER_WORDS`` rows; beyond about ten million keys it saturates and its false
    positive rate rises. Reads ``build_side`` twice.
    """
    num_words = min(
        1 << (build_side.count() // _KEYS_PER_WORD + 1023).bit_length(),
        MAX_BLOOM_FILTER_WORDS,
    )
    key_hash = F.xxhash64(key)
    bit1, bit2, bit3 = (
        _bit_mask(F.shiftright(key_hash, shift).cast("int")) for shift in (40, 46, 52)
    )
    word_index = key_hash.bitwiseAND(num_words - 1)
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = build_side.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(mask).alias("bloom_bits")
    )
    might_contain = (word_index == F.col("bloom_word")) & (
        mask.bitwiseAND(F.bitwise_not("bloom_bits")) == 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _salt(spread_by: Column | str) -> Column:
    return F.xxhash64(spread_by).bitwiseAND(NUM_SALTS - 1).cast("int")


def _bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at ``position`` modulo 64 set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
