"""Change data capture (CDC) from full extracts, and queries over the resulting change log.

Rows are compared column by column with typed, null-safe equality. Null differs from the empty
string, and column boundaries are never ambiguous, as they can be in concatenated strings.
"""

import operator
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from itertools import groupby, zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.columns import LOADED_AT, drop_audit_columns
from starmart.session import create_literal_df

CHANGE_OP = "_change_op"
SNAPSHOT_ID = "_snapshot_id"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def any_differs(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Return whether any pair of columns differs under null-safe equality."""
    return reduce(
        operator.or_, (~left.eqNullSafe(right) for left, right in pairs), F.lit(False)
    )


def compare_snapshots(
    new: DataFrame, previous: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return every key in either snapshot, with the columns of ``new`` and ``_change_op``.

    The operation is null for an unchanged key. Deleted keys keep their old values. Only columns
    present in both snapshots are compared. A null or duplicate key in ``new`` fails the job.
    """
    common_columns = [
        name for name in new.columns if name in previous.columns and name not in key
    ]
    before = previous.select(*key, F.struct(*key, *common_columns).alias("_before"))
    joined = _with_validated_key(new, key).join(before, list(key), "full_outer")
    is_deleted = F.col("_present").isNull()
    old_row = F.col("_before")
    operation = (
        F.when(is_deleted, DELETE)
        .when(old_row.isNull(), INSERT)
        .when(
            any_differs((F.col(name), old_row[name]) for name in common_columns), UPDATE
        )
    )
    output_columns = [
        (
            F.when(is_deleted, old_row[name]).otherwise(F.col(name)).alias(name)
            if name in common_columns
            else name
        )
        for name in new.columns
    ]
    return joined.select(*output_columns, operation.alias(CHANGE_OP))


def _with_validated_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Validate the key and add ``_present``, sharing the shuffle and sort of the following join."""
    is_first = F.row_number().over(Window.partitionBy(*key).orderBy(*key)) == 1
    is_valid = reduce(
        operator.and_, (F.col(name).isNotNull() for name in key), is_first
    )
    error_message = F.concat(
        F.lit("Null or repeated key in extract: "), F.struct(*key).cast("string")
    )
    return df.withColumn(
        "_present", F.when(is_valid, True).otherwise(F.raise_error(error_message))
    )


def snapshot_diff(new: DataFrame, previous: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``previous`` into ``new``."""
    return compare_snapshots(new, previous, key).where(F.col(CHANGE_OP).isNotNull())


def change_count_aggregates() -> dict[str, Column]:
    """Return aggregates that count changes by operation, keyed by load ledger column name."""
    return {
        "rows_inserted": F.count_if(F.col(CHANGE_OP) == INSERT),
        "rows_updated": F.count_if(F.col(CHANGE_OP) == UPDATE),
        "rows_deleted": F.count_if(F.col(CHANGE_OP) == DELETE),
    }


def find_change_times(extracts: DataFrame, time_column: str) -> list[datetime]:
    """Return the timestamps of the first extract and of each that differs from its predecessor.

    Each extract is reduced to a row count and a 64-bit fingerprint during the scan, so no data
    rows are shuffled. ``xxhash64`` skips nulls, so each column's null flag is hashed as well.
    """
    columns = [name for name in extracts.columns if name != time_column]
    fingerprint = F.bit_xor(F.xxhash64(*columns, *map(F.isnull, columns)))
    summaries = sorted(
        extracts.groupBy(time_column).agg(F.count("*"), fingerprint).collect()
    )
    return [
        next(group)[0]
        for _, group in groupby(summaries, key=lambda summary: summary[1:])
    ]


def build_change_log(
    extracts: DataFrame,
    key: Sequence[str],
    time_column: str,
    change_times: Sequence[datetime],
) -> DataFrame:
    """Build, with a single shuffle, the log that loading the extracts one by one would produce.

    ``change_times`` come from ``find_change_times``. ``_snapshot_id`` numbers them from 1 and
    ``_loaded_at`` holds the timestamp. Each key's window partition and the broadcast table of
    timestamps hold at most one row per extract.
    """
    columns = [name for name in extracts.columns if name != time_column]
    snapshot_times = create_literal_df(
        extracts.sparkSession,
        zip_longest(range(1, len(change_times) + 1), change_times, change_times[1:]),
        f"_number bigint, {time_column} timestamp_ntz, _next_time timestamp_ntz",
    )
    values = F.struct(*columns)
    snapshot_id = F.col("_number")
    key_window = Window.partitionBy(*key).orderBy(snapshot_id)
    in_previous = F.lag(snapshot_id).over(key_window).eqNullSafe(snapshot_id - 1)
    in_next = (
        F.lead(snapshot_id, default=len(change_times) + 1).over(key_window)
        == snapshot_id + 1
    )
    is_changed = ~values.eqNullSafe(F.lag(values).over(key_window))
    flagged = extracts.join(F.broadcast(snapshot_times), time_column).withColumns(
        {
            "_on_sight": F.when(~in_previous, INSERT).when(is_changed, UPDATE),
            "_afterwards": F.when(~in_next, DELETE),
        }
    )
    events = F.stack(
        F.lit(2),
        snapshot_id,
        time_column,
        "_on_sight",
        snapshot_id + 1,
        "_next_time",
        "_afterwards",
    )
    changes = flagged.select(*columns, events.alias(SNAPSHOT_ID, LOADED_AT, CHANGE_OP))
    return changes.where(F.col(CHANGE_OP).isNotNull())


def get_current_state(change_log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, excluding keys whose latest change is a delete."""
    next_change = F.lead(SNAPSHOT_ID).over(
        Window.partitionBy(*key).orderBy(SNAPSHOT_ID)
    )
    is_live = next_change.isNull() & (F.col(CHANGE_OP) != DELETE)
    return change_log.withColumn("_is_live", is_live).where("_is_live").drop("_is_live")


def get_latest_batch(change_log: DataFrame) -> DataFrame:
    """Return the rows inserted or updated by the latest logged load, without audit columns."""
    is_latest = F.col(SNAPSHOT_ID) == change_log.agg(F.max(SNAPSHOT_ID)).scalar()
    return drop_audit_columns(
        change_log.where(is_latest & (F.col(CHANGE_OP) != DELETE))
    )


def count_updates_per_column(change_log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count, per load and ``column_name``, the updates that changed that column (``edited``)."""
    columns = [
        name for name in drop_audit_columns(change_log).columns if name not in key
    ]
    key_window = Window.partitionBy(*key).orderBy(SNAPSHOT_ID)
    is_update = F.col(CHANGE_OP) == UPDATE
    change_flags = change_log.withColumns(
        {
            name: is_update & ~F.col(name).eqNullSafe(F.lag(name).over(key_window))
            for name in columns
        }
    )
    load_columns = [SNAPSHOT_ID, LOADED_AT]
    counts = change_flags.groupBy(*load_columns).agg(
        *[F.count_if(name).alias(name) for name in columns]
    )
    return counts.unpivot(load_columns, columns, "column_name", "edited")


def compare_key_sets(new: DataFrame, old: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each distinct key of either side with its ``membership``: added, common or removed."""
    all_keys = new.select(*key, F.lit(True).alias("_new")).union(
        old.select(*key, F.lit(False))
    )
    membership = (
        F.when(F.bool_and("_new"), "added")
        .when(F.bool_or("_new"), "common")
        .otherwise("removed")
    )
    return all_keys.groupBy(*key).agg(membership.alias("membership"))
