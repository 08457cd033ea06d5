"""Aggregations for charts: box plots, histograms, Pareto curves, stacked charts and forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import zero_if_null, percent
from starmart.operators.ordering import SortOrder, with_running_total
from starmart.session import checkpoint_and_measure


def five_number_summary(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``n``, ``min``, exact ``q1``, ``median`` and ``q3``, and ``max`` for each group.

    Intended for low-cardinality measures, such as a number of days. Values are pre-aggregated, so
    a group's quartiles need one entry per distinct value regardless of its row count.
    """
    counts = (
        df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    quartiles = F.percentile(value_col, [0.25, 0.5, 0.75], F.col("count"))
    return counts.groupBy(*group_cols).agg(
        F.sum("count").alias("n"),
        F.min(value_col).alias("min"),
        quartiles[0].alias("q1"),
        quartiles[1].alias("median"),
        quartiles[2].alias("q3"),
        F.max(value_col).alias("max"),
    )


def histogram(df: DataFrame, value_col: str, num_bins: int) -> DataFrame:
    """Count an integer measure in equal-width bins: 1-based ``bin``, ``lo``, ``hi`` and ``n``.

    A value on a boundary goes in the upper bin, and the maximum goes in the last bin. Bins are
    assigned with integer arithmetic to avoid rounding errors at the boundaries. The result has one
    bin if all values are equal, and is empty if there are no non-null values.
    """
    if num_bins < 1:
        raise ValueError("A histogram needs at least one bin")
    counts, bounds = checkpoint_and_measure(
        df.where(F.col(value_col).isNotNull()).groupBy(value_col).count(),
        least=F.min(value_col),
        greatest=F.max(value_col),
    )
    min_value = bounds["least"] or 0
    value_range = (bounds["greatest"] or 0) - min_value
    if value_range == 0:
        num_bins = 0 if bounds["least"] is None else 1
    scaled = (F.col(value_col).cast("bigint") - min_value) * num_bins
    bin_index = F.least(
        F.call_function("div", scaled, F.lit(max(value_range, 1))) + 1, F.lit(num_bins)
    )
    all_bins = df.sparkSession.range(1, num_bins + 1).select("id", F.lit(0))
    grouped = (
        counts.select(bin_index.alias("bin"), "count").union(all_bins).groupBy("bin")
    )
    return grouped.agg(F.sum("count").alias("n")).select(
        F.col("bin").cast("int"),
        (min_value + (F.col("bin") - 1) * value_range / max(num_bins, 1)).alias("lo"),
        (min_value + F.col("bin") * value_range / max(num_bins, 1)).alias("hi"),
        "n",
    )


def pareto_analysis(df: DataFrame, value_col: str, ties: SortOrder) -> DataFrame:
    """Rank all rows by ``value_col`` descending and add the cumulative percentage ``cum_pct``.

    Null values sort last and get a null ``cum_pct``. Negative values are included, so ``cum_pct``
    can exceed 100.
    """
    ranked = with_running_total(df, [F.desc_nulls_last(value_col), *ties], value_col)
    cum_pct = F.when(
        F.col(value_col).isNotNull(), percent("running_total", "grand_total")
    )
    return ranked.select("position", *df.columns, cum_pct.alias("cum_pct"))


def with_stacked_bounds(
    totals: DataFrame, stack_col: str, order_by: SortOrder, value_col: str
) -> DataFrame:
    """Add each layer's ``band_lower`` and ``band_upper``. Assumes few layers per stack."""
    stack_window = Window.partitionBy(stack_col).orderBy(*order_by)
    upper = zero_if_null(
        F.sum(value_col).over(stack_window.rowsBetween(Window.unboundedPreceding, 0))
    )
    value_type = totals.schema[value_col].dataType
    return totals.withColumns(
        {
            "band_lower": (upper - zero_if_null(value_col)).cast(value_type),
            "band_upper": upper.cast(value_type),
        }
    )


def rollup_hierarchy(
    df: DataFrame, hierarchy_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Sum ``value_col`` at each hierarchy level. ``level`` is its column name, or ``total``."""
    level_names = F.lit([*reversed(hierarchy_cols), "total"])
    level = F.get(level_names, F.bit_count(F.grouping_id()))
    total = F.sum(value_col).cast(df.schema[value_col].dataType)
    subtotals = df.rollup(*hierarchy_cols).agg(
        level.alias("level"), total.alias(value_col)
    )
    return subtotals.select("level", *hierarchy_cols, value_col)


def seasonal_forecast(
    monthly: DataFrame, series_col: str, period_col: str, value_col: str, horizon: int
) -> DataFrame:
    """Return the ``slope`` and ``forecast`` of each series for the next ``horizon`` months.

    The forecast is a least-squares linear trend plus the series' mean residual for the same
    calendar month. All series cover the same months, and missing values are filled with zero.
    Each series has one row per month, so the window partitions stay small.
    """
    points, bounds = checkpoint_and_measure(
        monthly.select(
            series_col,
            (F.year(period_col) * 12 + F.month(period_col) - 1).alias("t"),
            value_col,
        ),
        first=F.min("t"),
        last=F.max("t"),
    )
    first_month = bounds["first"] or 0
    last_month = bounds["last"] or 0
    months = F.explode(F.sequence(F.lit(first_month), F.lit(last_month + horizon)))
    month_spine = (
        points.select(series_col).distinct().select(series_col, months.alias("t"))
    )
    t, y = F.col("t"), F.col("y")
    filled = (
        points.unionByName(month_spine, allowMissingColumns=True)
        .groupBy(series_col, "t")
        .agg(
            F.when(
                t <= last_month, zero_if_null(F.sum(value_col)).cast("double")
            ).alias("y")
        )
    )
    series_window = Window.partitionBy(series_col)
    slope = zero_if_null(F.regr_slope(y, t).over(series_window))
    trend = F.avg(y).over(series_window) + slope * (t - (first_month + last_month) / 2)
    fitted = filled.withColumns({"slope": slope, "trend": trend, "month": t % 12 + 1})
    seasonality = zero_if_null(
        F.avg(y - F.col("trend")).over(Window.partitionBy(series_col, "month"))
    )
    month_start = F.make_date(F.floor(t / 12), "month", F.lit(1))
    forecasts = fitted.withColumn("forecast", F.col("trend") + seasonality).where(
        t > last_month
    )
    return forecasts.select(
        series_col, month_start.alias(period_col), "slope", "forecast"
    )
