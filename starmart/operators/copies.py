"""Deduplication of rows that a source delivered more than once or that are already stored.

Rows are identified by key alone, and a null key fails the job. Rows are shuffled by key. When a
key has many duplicates, each task deduplicates locally before the shuffle, so skew is safe.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.key_sets import KeySet
from starmart.operators.ordering import top_n_rows_per_group

IS_NEW = "_is_new"

# Target maximum rows per range partition. Sorting this many invoice lines takes about 200 MB.
MAX_RANGE_ROWS = 1_000_000

# Rows are counted in hash buckets by key. A bucket is skewed if it exceeds twice the mean + margin.
_NUM_BUCKETS = 1024
_SKEW_MARGIN_ROWS = 10_000


def require_non_null_key(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows with a check that fails the job when a null ``key`` is read."""
    return df.withColumn(key, F.coalesce(key, F.raise_error(f"A row has no {key}")))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Faster than ``dropDuplicates`` on wide rows with strings."""
    return _keep_first_per_key(require_non_null_key(df, key), key)


def mark_new_rows(batch: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``batch`` by key and set ``_is_new`` for keys that are not in ``existing``.

    Each output partition holds one sorted key range. Range partitioning also co-locates duplicates,
    so it is the only shuffle unless a skewed batch has to be deduplicated first. Larger batches
    get more partitions rather than larger ones, whose sorts would spill.
    """
    row_count, is_skewed = _measure_size_and_skew(batch, key)
    df = (
        deduplicate_by_key(batch, key)
        if is_skewed
        else require_non_null_key(batch, key)
    )
    flagged = KeySet(existing, key).mark(df, "_is_stored")
    deduplicated = _keep_first_per_key(
        _range_partition(flagged, key, row_count), key
    ).sortWithinPartitions(key)
    return deduplicated.select(*batch.columns, (~F.col("_is_stored")).alias(IS_NEW))


def _keep_first_per_key(df: DataFrame, key: str) -> DataFrame:
    return top_n_rows_per_group(df, [key], [key], 1, "_copy").drop("_copy")


def _range_partition(df: DataFrame, key: str, row_count: int) -> DataFrame:
    num_partitions = math.ceil(row_count / MAX_RANGE_ROWS)
    if num_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(num_partitions, key)
    # Omit the partition count so that adaptive query execution can coalesce small partitions.
    return df.repartitionByRange(key)


def _measure_size_and_skew(df: DataFrame, key: str) -> tuple[int, bool]:
    bucket_counts = df.groupBy(F.pmod(F.xxhash64(key), F.lit(_NUM_BUCKETS))).count()
    row_count, max_bucket_size = (
        value or 0
        for value in bucket_counts.agg(F.sum("count"), F.max("count")).first()
    )
    return row_count, max_bucket_size > 2 * row_count / _NUM_BUCKETS + _SKEW_MARGIN_ROWS
