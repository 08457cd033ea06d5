"""Ranks, row numbers and running totals over a global sort order.

An unpartitioned window sends every row to a single task. These operators range-partition the data
instead, process each partition independently and add the totals of the preceding partitions as an
offset. The sort order must be total (no ties), so that the result does not depend on the input
partitioning or the range boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starmart.functions.numbers import zero_if_null
from starmart.session import checkpoint_and_measure

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33

# A word is a bigint bitmap of 2^6 consecutive IDs.
_WORD_SHIFT = 6
_MAX_BIT_INDEX = (1 << _WORD_SHIFT) - 1


def top_n_rows(
    rows: DataFrame, order: SortOrder, n: int, rank_column: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows in ``order``, ranked from 1. Each task emits at most ``n``."""
    top_df = number_in_place(rows.orderBy(*order).limit(n), order, rank_column)
    return top_df.select(F.col(rank_column).cast("int"), *rows.columns)


def top_n_rows_per_group(
    rows: DataFrame,
    group_columns: Sequence[str],
    order: SortOrder,
    n: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per group. For ``n`` <= 1000, Spark limits before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order))
    return rows.withColumn(rank_column, rank).where(F.col(rank_column) <= n)


def with_serial_numbers(
    rows: DataFrame, order: SortOrder, name: str, after: int = 0
) -> DataFrame:
    """Number the rows consecutively in ``order``, starting at ``after + 1``, with one shuffle."""
    return _range_partition(rows, order).select(
        *rows.columns, (F.col("_position") + after).alias(name)
    )


def number_in_place(
    rows: DataFrame, order: SortOrder, name: str, after: int = 0
) -> DataFrame:
    """Shuffle-free ``with_serial_numbers`` for rows in a single partition, e.g. after a limit."""
    return rows.sortWithinPartitions(*order).withColumn(
        name, _row_number_in_partition() + after
    )


def number_distinct_ids(
    rows: DataFrame, batch_column: str, id_column: str, name: str, after: int = 0
) -> DataFrame:
    """Number the distinct (batch, integer ID) pairs in sorted order, starting at ``after + 1``.

    Consecutive IDs are packed into bitmap words during the scan, which also deduplicates them.
    Only the words are shuffled and sorted, which for dense IDs is 1/64 of the rows.
    """
    id_value = F.col(id_column).cast("bigint")
    bitmap = F.col("_bits")
    bit_index = F.col("_place")
    id_bit_index = id_value.bitwiseAND(_MAX_BIT_INDEX).cast("int")
    bitmap_agg = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), id_bit_index)
    )
    words_df = rows.groupBy(
        batch_column, F.shiftright(id_value, _WORD_SHIFT).alias("_word")
    ).agg(
        bitmap_agg.alias("_bits"),
        F.bit_count(bitmap_agg).alias("_ids"),
        F.min(id_bit_index).alias("_lowest"),
        F.max(id_bit_index).alias("_highest"),
    )
    unpacked_df = (
        with_running_total(words_df, [batch_column, "_word"], "_ids")
        .withColumn("_place", F.explode(F.sequence("_lowest", "_highest")))
        .where(F.getbit(bitmap, bit_index) == 1)
    )
    higher_bit_count = (
        F.bit_count(F.call_function("shiftrightunsigned", bitmap, bit_index)) - 1
    )
    return unpacked_df.select(
        (F.shiftleft("_word", _WORD_SHIFT) + bit_index).alias(id_column),
        batch_column,
        (F.col("running_total") - higher_bit_count + after).alias(name),
    )


def with_running_total(
    rows: DataFrame, order: SortOrder, value_column: str
) -> DataFrame:
    """Add a 1-based ``position`` and the ``running_total`` and ``grand_total`` of a column."""
    partitioned_df = _range_partition(rows, order)
    offsets = _partition_offsets(partitioned_df, zero_if_null(F.sum(value_column)))
    local_running_total = zero_if_null(
        F.sum(value_column).over(Window.partitionBy("_range").orderBy("_position"))
    )
    return partitioned_df.select(
        F.col("_position").alias("position"),
        *rows.columns,
        (F.get(offsets, "_range") + local_running_total).alias("running_total"),
        F.element_at(offsets, -1).alias("grand_total"),
    )


def _range_partition(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_range`` and a global ``_position``.

    Spark samples the data to choose range boundaries, so the checkpoint is required for later
    passes and retried tasks to see the same partitions.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned_df, partition_bounds = checkpoint_and_measure(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_position": _row_number_in_partition()}
        ),
        first=F.min("_range"),
        last=F.max("_range"),
    )
    if partition_bounds["first"] == partition_bounds["last"]:
        return partitioned_df
    row_offset = F.get(_partition_offsets(partitioned_df, F.count("*")), "_range")
    return partitioned_df.withColumn("_position", F.col("_position") + row_offset)


def _row_number_in_partition() -> Column:
    return F.monotonically_increasing_id() % _IDS_PER_PARTITION + 1


def _partition_offsets(partitioned_df: DataFrame, agg_expr: Column) -> Column:
    """Return a constant array of exclusive prefix sums by partition, ending in the grand total.

    It has one entry per shuffle partition, regardless of data size.
    """
    totals_df = partitioned_df.groupBy("_range").agg(agg_expr.alias("total"))
    totals = dict(totals_df.collect())
    ordered_totals = (
        totals.get(index, 0) for index in range(max(totals, default=0) + 1)
    )
    offsets_csv = ",".join(map(str, accumulate(ordered_totals, initial=0)))
    return F.split(F.lit(offsets_csv), ",").cast(
        ArrayType(totals_df.schema["total"].dataType)
    )
