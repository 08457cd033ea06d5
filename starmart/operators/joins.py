"""Many-to-one joins that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_and_measure

NUM_SALT_BUCKETS = 1024

# Maximum number of integer keys to broadcast with a hint, at about 30 bytes each.
MAX_BROADCAST_KEYS = 1_000_000


def join_many_to_one(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have at most one row per join key.

    There is no broadcast hint because lookup tables grow with the data: Spark broadcasts one only
    while it is under the size threshold. Above that, AQE splits skewed partitions, but only if the
    join itself shuffles both sides. A lookup that was just grouped or deduplicated by the key
    would skip its shuffle and leave a hot key in a single task. Wrapping the key in
    ``greatest(key, key)`` preserves its value and forces the join to shuffle it again.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(
        lookup_df.withColumn(join_keys[0], F.greatest(join_keys[0], join_keys[0])),
        join_keys,
        how,
    )


def find_unmatched_keys(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of ``rows`` not in ``lookup_df``, with a broadcast hint if few.

    The keys are counted eagerly and are usually few even when ``lookup_df`` is huge. Joining to
    them instead of ``lookup_df`` then identifies matched rows without shuffling ``rows`` by key.
    """
    distinct_keys_df = rows.select(key).dropna().distinct()
    unmatched_df, metrics = checkpoint_and_measure(
        distinct_keys_df.join(lookup_df, key, "left_anti"), keys=F.count("*")
    )
    return (
        F.broadcast(unmatched_df)
        if metrics["keys"] <= MAX_BROADCAST_KEYS
        else unmatched_df
    )


def with_group_total(
    rows: DataFrame, group_column: str, value: Column | str, name: str, spread_by: str
) -> DataFrame:
    """Add each group's sum of ``value`` to its rows, without shuffling a group to a single task.

    Groups are salted with a hash of ``spread_by``. Only the partial sums are combined, and the
    totals are joined back on group and salt. ``rows`` is read twice, and ``group_column`` must not
    contain nulls.
    """
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    totals_df = (
        salted_df.groupBy(group_column, "_salt")
        .agg(F.sum(value).alias(name))
        .withColumn(name, F.sum(name).over(Window.partitionBy(group_column)))
    )
    return salted_df.join(totals_df, [group_column, "_salt"]).select(
        *rows.columns, name
    )
