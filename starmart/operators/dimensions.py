"""Type 2 slowly changing dimensions, surrogate key lookups and the date dimension.

A dimension has a surrogate key, ``version``, ``date_from``, ``date_to``, a business key and its
tracked attributes. A version is valid over ``[date_from, date_to)`` and is open (current) while
``date_to`` is null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.functions.numbers import zero_if_null
from starmart.operators.columns import with_label_columns, union_all
from starmart.operators.joins import join_many_to_one
from starmart.operators.ordering import number_in_place, with_serial_numbers
from starmart.session import checkpoint_and_measure, create_literal_df, run_concurrently

# First and last year of the date dimension when the input has no dates to derive them from.
DEFAULT_CALENDAR_YEARS = (2013, 2016)


@dataclass(frozen=True)
class DimensionSpec:
    """The key columns and tracked attributes of an SCD2 dimension."""

    surrogate_key: str
    business_key: str
    attributes: tuple[str, ...]

    @property
    def history_columns(self) -> list[str]:
        """All columns, in display order for a member's version history."""
        key_columns = [self.surrogate_key, self.business_key, "version"]
        return [*key_columns, *self.attributes, "date_from", "date_to"]


@dataclass(frozen=True)
class MergeCounts:
    """The number of new members (``inserted``) and later versions (``updated``) in a merge."""

    inserted: int
    updated: int


def open_rows(dimension_df: DataFrame) -> DataFrame:
    """Return the current version of each member."""
    return dimension_df.where(F.col("date_to").isNull())


def build_new_versions(
    dimension_df: DataFrame | None,
    source_df: DataFrame,
    spec: DimensionSpec,
    effective_at: Column,
) -> DataFrame:
    """Build versions, without surrogate keys, for the new and changed members in ``source_df``.

    ``effective_at`` is a literal for a single run, or a column when ``source_df`` spans several
    runs; both need one shuffle. Source rows at or before the start of a member's open version are
    ignored as replays. Null business keys are skipped, and a duplicate key at the same timestamp
    fails the job.
    """
    key = spec.business_key
    attributes = F.struct(*spec.attributes)
    timeline_df = source_df.where(F.col(key).isNotNull()).select(
        key,
        *spec.attributes,
        effective_at.alias("date_from"),
        F.lit(None).cast("int").alias("version"),
    )
    if dimension_df is not None:
        timeline_df = timeline_df.unionByName(
            open_rows(dimension_df).select(*timeline_df.columns)
        )
    is_existing = F.col("version").isNotNull()
    history_window = Window.partitionBy(key).orderBy(
        "date_from", F.asc_nulls_first("version")
    )

    # Replayed rows sort before the open version, so keep only that version and the rows after it.
    unbounded_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    without_replays_df = timeline_df.withColumns(
        {
            "_base": zero_if_null(F.max("version").over(history_window)),
            "_open": zero_if_null(F.max("version").over(unbounded_window)),
        }
    ).where(F.col("_base") == F.col("_open"))

    error_message = F.concat(
        F.lit(f"Repeated {key} in one run: "), F.col(key).cast("string")
    )
    is_changed = (
        F.when(is_existing, False)
        .when(
            F.lag("date_from").over(history_window) == F.col("date_from"),
            F.raise_error(error_message),
        )
        .otherwise(~attributes.eqNullSafe(F.lag(attributes).over(history_window)))
    )
    changes_df = without_replays_df.withColumn("_changed", is_changed).where("_changed")
    return changes_df.select(
        (F.col("_base") + F.row_number().over(history_window)).alias("version"),
        "date_from",
        F.lead("date_from").over(history_window).alias("date_to"),
        key,
        *spec.attributes,
    )


def scd2_merge(
    dimension_df: DataFrame,
    source_df: DataFrame,
    spec: DimensionSpec,
    effective_at: Column,
) -> tuple[DataFrame, MergeCounts]:
    """Merge ``source_df`` into the dimension and return the result with the merge counts.

    Members that are unchanged or missing from the source stay open. New versions get consecutive
    surrogate keys above the current maximum, ordered by effective time and business key.
    """
    (versions_df, metrics), max_key = run_concurrently(
        dimension_df.sparkSession,
        lambda: checkpoint_and_measure(
            build_new_versions(dimension_df, source_df, spec, effective_at),
            inserted=F.count_if(F.col("version") == 1),
            updated=F.count_if(F.col("version") > 1),
            first_partition=F.min(F.spark_partition_id()),
            last_partition=F.max(F.spark_partition_id()),
        ),
        lambda: dimension_df.agg(F.max(spec.surrogate_key)).first()[0] or 0,
    )
    # Most runs have so few changes that AQE coalesces the new versions into a single partition.
    is_multi_partition = metrics["first_partition"] != metrics["last_partition"]
    assign_keys = with_serial_numbers if is_multi_partition else number_in_place
    keyed_df = assign_keys(
        versions_df, ["date_from", spec.business_key], spec.surrogate_key, max_key
    )
    counts = MergeCounts(metrics["inserted"], metrics["updated"])
    has_superseded = max_key > 0 and counts.updated > 0
    existing_df = (
        _close_superseded_versions(dimension_df, versions_df, spec)
        if has_superseded
        else dimension_df
    )
    return union_all([existing_df, keyed_df]).select(*dimension_df.columns), counts


def _close_superseded_versions(
    dimension_df: DataFrame, versions_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    end_dates_df = versions_df.where(F.col("version") > 1).select(
        spec.business_key,
        (F.col("version") - 1).alias("version"),
        F.col("date_from").alias("_end"),
    )
    joined_df = dimension_df.join(end_dates_df, [spec.business_key, "version"], "left")
    return joined_df.withColumn("date_to", F.coalesce("date_to", "_end")).drop("_end")


def summarize_merge_activity(
    dimensions: Mapping[str, DataFrame], run_times: Sequence[datetime]
) -> DataFrame:
    """Count ``inserted``, ``updated`` and ``open_rows`` per ``dimension`` and ``run_at``.

    Every member always has an open version, so ``open_rows`` is the running total of inserts.
    """
    version_dfs = [
        with_label_columns(
            df.select(F.col("date_from").alias("run_at"), "version"), dimension=name
        )
        for name, df in dimensions.items()
    ]
    all_runs_df = create_literal_df(
        version_dfs[0].sparkSession,
        product(dimensions, run_times),
        "dimension string, run_at timestamp_ntz",
    )
    activity_df = (
        union_all([*version_dfs, all_runs_df])
        .groupBy("dimension", "run_at")
        .agg(
            F.count_if(F.col("version") == 1).alias("inserted"),
            F.count_if(F.col("version") > 1).alias("updated"),
        )
    )
    cumulative_window = Window.partitionBy("dimension").orderBy("run_at")
    return activity_df.withColumn(
        "open_rows", F.sum("inserted").over(cumulative_window)
    )


def history_faults(dimension_df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return one row with the ``versions`` count and the violations of each SCD2 integrity rule.

    A member's versions must be numbered consecutively from 1. Each must have a positive duration,
    differ from the previous version and end exactly when the next begins. Only the last is open.
    """
    history_window = Window.partitionBy(spec.business_key).orderBy(
        "date_from", "version"
    )
    attributes = F.struct(*spec.attributes)
    end = F.col("date_to")
    next_start = F.lead("date_from").over(history_window)
    violations = {
        "misnumbered": ~F.col("version").eqNullSafe(
            F.row_number().over(history_window)
        ),
        "zero_length": end <= F.col("date_from"),
        "unchanged": attributes.eqNullSafe(F.lag(attributes).over(history_window)),
        "gaps": end.isNotNull() & (next_start.isNull() | (end < next_start)),
        "overlaps": next_start.isNotNull() & (end.isNull() | (end > next_start)),
    }
    flagged_df = dimension_df.where(F.col(spec.business_key).isNotNull()).withColumns(
        violations
    )
    return flagged_df.agg(
        F.count("*").alias("versions"),
        *[F.count_if(name).alias(name) for name in violations],
    )


def with_current_surrogate_key(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    spec: DimensionSpec,
    business_id: str,
    key: str,
) -> DataFrame:
    """Add the current surrogate key for ``business_id`` as column ``key``; null if unmatched."""
    lookup_df = open_rows(dimension_df).select(
        F.col(spec.business_key).alias(business_id),
        F.col(spec.surrogate_key).alias(key),
    )
    return join_many_to_one(facts_df, lookup_df, business_id)


def with_business_id(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    spec: DimensionSpec,
    key: str,
    business_id: str,
) -> DataFrame:
    """Add the business key for the surrogate ``key`` as column ``business_id``."""
    lookup_df = dimension_df.select(
        F.col(spec.surrogate_key).alias(key),
        F.col(spec.business_key).alias(business_id),
    )
    return join_many_to_one(facts_df, lookup_df, key)


def is_valid_at(as_of: Column) -> Column:
    """Return whether a version is valid at ``as_of``. Version 1 also covers all earlier times."""
    has_started = (F.col("version") == 1) | (F.col("date_from") <= as_of)
    return has_started & (F.col("date_to").isNull() | (as_of < F.col("date_to")))


def build_date_dimension(df: DataFrame, date_column: str) -> DataFrame:
    """Build one row per day, covering full years from the earliest to the latest date in ``df``."""
    first_year, last_year = DEFAULT_CALENDAR_YEARS
    years_df = df.agg(
        F.coalesce(F.year(F.min(date_column)), F.lit(first_year)).alias("first_year"),
        F.coalesce(F.year(F.max(date_column)), F.lit(last_year)).alias("last_year"),
    ).select(F.explode(F.sequence("first_year", "last_year")).alias("year"))
    year_start = F.make_date("year", F.lit(1), F.lit(1))
    year_end = F.make_date("year", F.lit(12), F.lit(31))
    return years_df.withColumn(
        "date", F.explode(F.sequence(year_start, year_end))
    ).select(
        date_key("date").alias("datekey"),
        "date",
        "year",
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
    )
