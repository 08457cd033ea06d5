"""Metrics for the data quality checks. Each function scans its table once."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import zero_if_null, percent
from starmart.operators.columns import combine_summaries, union_all
from starmart.operators.dimensions import open_rows
from starmart.operators.key_sets import KeySet

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# A column fails the null check if its null percentage exceeds this threshold.
MAX_NULL_PERCENT = 5
# Row counts that differ by more than this percentage trigger a warning.
MAX_COUNT_GAP_PERCENT = 1


def dangling_values(rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return each orphaned foreign key ``value`` with its ``column_name`` and ``row_count``.

    ``parents`` maps each foreign key column to a single-column DataFrame of parent keys. A value is
    orphaned if it is non-null and missing from its parent. If the parent keys fit in bitmaps, only
    orphans are shuffled. Otherwise all values are, but they are pre-aggregated so that a hot key
    reaches the join as one row. The parents are sized eagerly.
    """
    columns = list(parents)
    foreign_keys = rows.select(F.posexplode(F.array(*columns)).alias("place", "value"))
    parent_keys = union_all(
        parent.toDF("value").withColumn("place", F.lit(index))
        for index, parent in enumerate(parents.values())
    )

    def count_by_value(df: DataFrame) -> DataFrame:
        non_null = df.where(F.col("value").isNotNull())
        return non_null.groupBy("place", "value").agg(F.count("*").alias("row_count"))

    key_set = KeySet(parent_keys, "value", per=["place"])
    if key_set.is_broadcast_to(foreign_keys):
        orphans = count_by_value(key_set.others(foreign_keys))
    else:
        orphans = count_by_value(foreign_keys).join(
            parent_keys, ["place", "value"], "left_anti"
        )
    return orphans.select(
        F.get(F.lit(columns), "place").alias("column_name"), "value", "row_count"
    )


def dangling_counts(rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return the orphaned row count, ``dangling``, for each ``column_name`` in ``parents``."""

    def count_orphans(column: str) -> Column:
        count = F.when(F.col("column_name") == column, F.col("row_count"))
        return zero_if_null(F.sum(count)).alias(column)

    # A global aggregate returns a row even for empty input, so columns without orphans report 0.
    totals = dangling_values(rows, parents).agg(*map(count_orphans, parents))
    return totals.unpivot([], list(parents), "column_name", "dangling")


def duplicate_keys(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with the ``row_count`` and the number of non-null ``duplicate_keys``."""
    key_counts = rows.groupBy(*key_cols).count()
    key_is_not_null = reduce(operator.and_, map(F.isnotnull, key_cols))
    return key_counts.agg(
        zero_if_null(F.sum("count")).alias("row_count"),
        F.count_if(key_is_not_null & (F.col("count") > 1)).alias("duplicate_keys"),
    )


def check_duplicate_current_rows(dimension: DataFrame, business_key: str) -> DataFrame:
    """Return one row with the ``open_rows`` count, their ``duplicate_keys`` and ``failed``."""
    counts = duplicate_keys(open_rows(dimension), [business_key])
    failed = (F.col("duplicate_keys") > 0).alias("failed")
    return counts.select(
        F.col("row_count").alias("open_rows"), "duplicate_keys", failed
    )


def check_null_rates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count``, ``null_count``, ``null_pct`` and ``failed`` per ``column_name``."""
    null_counts = [F.count_if(F.col(name).isNull()).alias(name) for name in columns]
    counts = rows.agg(F.count("*").alias("row_count"), *null_counts)
    per_column = counts.unpivot("row_count", list(columns), "column_name", "null_count")
    return _with_null_check_status(
        per_column.select("column_name", "row_count", "null_count")
    )


def reconcile_counts(staged: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row comparing the ``staged`` and ``gold_current`` row counts.

    ``strict_status`` fails on any difference. ``tolerant_status`` only warns, and only if the
    staging table is non-empty and the difference exceeds one percent of its row count.
    """
    counts = combine_summaries(
        staged.agg(F.count("*").alias("staged")),
        current.agg(F.count("*").alias("gold_current")),
    )
    return _with_reconciliation_status(counts)


def profile_dimension(
    dimension: DataFrame, business_key: str, staged: DataFrame
) -> DataFrame:
    """Return one row with three quality metrics for a dimension, computed in a single pass.

    It combines ``duplicate_keys`` for the current rows, ``check_null_rates`` for the business key
    across all versions, and ``reconcile_counts`` for the staged and current rows.
    """
    key_counts = dimension.groupBy(business_key).agg(
        F.count("*").alias("versions"), F.count_if(F.isnull("date_to")).alias("open")
    )
    key_is_null = F.isnull(business_key)
    counts = union_all([key_counts, staged.select(F.lit(True).alias("is_staged"))]).agg(
        zero_if_null(F.sum("versions")).alias("row_count"),
        zero_if_null(F.sum(F.when(key_is_null, F.col("versions")))).alias("null_count"),
        F.count_if(~key_is_null & (F.col("open") > 1)).alias("duplicate_keys"),
        F.count("is_staged").alias("staged"),
        zero_if_null(F.sum("open")).alias("gold_current"),
    )
    return _with_reconciliation_status(_with_null_check_status(counts))


def _with_null_check_status(counts: DataFrame) -> DataFrame:
    exceeds_threshold = (
        F.col("null_count") * 100 > F.col("row_count") * MAX_NULL_PERCENT
    )
    null_pct = zero_if_null(percent("null_count", "row_count"))
    return counts.withColumns({"null_pct": null_pct, "failed": exceeds_threshold})


def _with_reconciliation_status(counts: DataFrame) -> DataFrame:
    staged_count = F.col("staged")
    diff = F.abs(F.col("staged") - F.col("gold_current"))
    exceeds_tolerance = (staged_count > 0) & (
        diff * 100 > staged_count * MAX_COUNT_GAP_PERCENT
    )
    return counts.withColumns(
        {
            "strict_status": F.when(diff > 0, FAIL).otherwise(PASS),
            "tolerant_status": F.when(exceeds_tolerance, WARN).otherwise(PASS),
        }
    )


def date_coverage(calendar: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the calendar's date range, the ``missing`` row count and ``failed`` per ``fact``.

    ``missing`` counts fact rows whose non-null ``datekey`` is not in the calendar. Each fact needs
    a ``datekey`` column, plus a ``row_count`` column if it is pre-aggregated.
    """
    date_range = calendar.agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count("*").alias("days"),
    )

    def count_missing(name: str, rows: DataFrame) -> DataFrame:
        row_count = F.sum("row_count") if "row_count" in rows.columns else F.count("*")
        daily = (
            rows.dropna(subset="datekey")
            .groupBy("datekey")
            .agg(row_count.alias("size"))
        )
        return daily.join(calendar, "datekey", "left_anti").agg(
            zero_if_null(F.sum("size")).alias(name)
        )

    missing_counts = [count_missing(name, rows) for name, rows in facts.items()]
    coverage = combine_summaries(date_range, *missing_counts).unpivot(
        date_range.columns, list(facts), "fact", "missing"
    )
    failed = (F.col("missing") > 0).alias("failed")
    return coverage.select("fact", *date_range.columns, "missing", failed)


def profile_key(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with the row count and a key's exact null, distinct and uniqueness metrics."""
    value_counts = rows.groupBy(F.col(column).alias("value")).count()
    counts = value_counts.agg(
        zero_if_null(F.sum("count")).alias("row_count"),
        zero_if_null(F.sum(F.when(F.col("value").isNull(), F.col("count")))).alias(
            "pk_null_count"
        ),
        F.count("value").alias("pk_distinct_count"),
    )
    return counts.withColumn(
        "pk_uniqueness_pct", percent("pk_distinct_count", "row_count")
    )
