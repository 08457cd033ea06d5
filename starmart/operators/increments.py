"""Select incremental rows from an append-only source and merge them into stored totals."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal
from starmart.operators.key_sets import KeySet

FIRST_BATCH = "_first_batch"
LAST_BATCH = "_last_batch"


def rows_after_watermark(
    df: DataFrame, date_column: str, watermark: date, lookback_days: int = 0
) -> DataFrame:
    """Return the rows dated strictly after ``watermark`` minus ``lookback_days``."""
    if lookback_days < 0:
        raise ValueError("The look-back must not be negative")
    return df.where(
        F.col(date_column) > date_literal(watermark - timedelta(days=lookback_days))
    )


def filter_by_parent_keys(
    parent_df: DataFrame, child_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``child_df`` whose key is in ``parent_df``, filtering during the scan."""
    return KeySet(parent_df, key).matching(child_df)


def key_range_predicate(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate that ``key`` is between the batch's minimum and maximum.

    Only rows in this range can match the batch. IDs mostly increase over time, so Parquet
    statistics or a database index let a scan of another table skip most other rows.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    return F.lit(False) if min_key is None else F.col(key).between(min_key, max_key)


def merge_running_totals(
    totals_df: DataFrame | None,
    batch_totals_df: DataFrame,
    group_columns: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Add a batch's additive measures to the running totals of each group.

    Null is a valid grouping value. Each row records the first and last batch that contributed.
    """
    batch_id_literal = F.lit(batch_id).cast("bigint")
    batch_df = batch_totals_df.withColumns(
        {FIRST_BATCH: batch_id_literal, LAST_BATCH: batch_id_literal}
    )
    if totals_df is None:
        return batch_df
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in batch_totals_df.schema
        if field.name not in group_columns
    ]
    batch_bounds = [
        F.min(FIRST_BATCH).alias(FIRST_BATCH),
        F.max(LAST_BATCH).alias(LAST_BATCH),
    ]
    return (
        totals_df.unionByName(batch_df)
        .groupBy(*group_columns)
        .agg(*sums, *batch_bounds)
    )
