"""Fiscal calendar with periods and holidays, and fiscal year-to-date revenue."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null
from starmart.operators.dimensions import build_date_dimension
from starmart.session import checkpoint_and_measure, create_literal_df
from starmart.sources.warehouse import GOLD, Table, Warehouse

FISCAL_CALENDAR = Table(GOLD, "dimfiscaldate")
CUMULATIVE_SALES = Table(GOLD, "cumulative_sales")

# The fiscal calendar always covers at least this inclusive date range.
PLANNING_DATE_RANGE = (date(2010, 1, 1), date(2030, 12, 31))


@dataclass(frozen=True)
class FiscalRules:
    """The first month of the fiscal year, and the annual holidays as (month, day) pairs.

    A fiscal year is named after the calendar year in which it ends.
    """

    first_month: int = 7
    holidays: tuple[tuple[int, int], ...] = ((1, 1), (5, 1), (12, 25))

    def __post_init__(self) -> None:
        if not 1 <= self.first_month <= 12:
            raise ValueError("The first month of a fiscal year must be 1 to 12")

    def describe(self, calendar: DataFrame) -> DataFrame:
        """Add fiscal period, weekday and holiday flag columns to a date dimension."""
        months_elapsed = F.pmod(F.col("month") - self.first_month, F.lit(12))
        holiday_keys = [100 * month + day for month, day in self.holidays]
        return calendar.withColumns(
            {
                "fiscal_year": F.year(F.add_months("date", 11 - months_elapsed)),
                "fiscal_quarter": F.floor(months_elapsed / 3).cast("int") + 1,
                "fiscal_month": months_elapsed + 1,
                "weekday": F.date_format("date", "EEEE"),
                "is_holiday": (100 * F.col("month") + F.col("day")).isin(holiday_keys),
            }
        )


def load_cumulative_sales(
    warehouse: Warehouse, daily_sales: DataFrame, rules: FiscalRules
) -> None:
    """Write the fiscal calendar and the fiscal year-to-date revenue per territory.

    ``daily_sales`` has ``salesterritory``, ``date`` and ``revenue`` columns. Every territory gets a
    row for each day between the first and last sale across all territories. The running total is
    partitioned by territory and fiscal year, so no window partition exceeds 366 rows.
    """
    daily_sales, bounds = checkpoint_and_measure(
        daily_sales, first=F.min("date"), last=F.max("date")
    )
    boundary_dates = create_literal_df(
        warehouse.spark, zip([*PLANNING_DATE_RANGE, *bounds.values()]), "date date"
    )
    warehouse.replace(
        FISCAL_CALENDAR, rules.describe(build_date_dimension(boundary_dates, "date"))
    )

    all_dates = F.explode(
        F.sequence(*[F.lit(bounds[bound]).cast("date") for bound in ("first", "last")])
    )
    date_spine = (
        daily_sales.select("salesterritory").distinct().withColumn("date", all_dates)
    )
    filled = (
        daily_sales.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("salesterritory", "date")
        .agg(zero_if_null(F.sum("revenue")).cast(MONEY_TOTAL_TYPE).alias("revenue"))
    )
    calendar = warehouse.read(FISCAL_CALENDAR).drop("datekey", "year", "month", "day")
    ytd_window = Window.partitionBy("salesterritory", "fiscal_year").orderBy("date")
    fiscal_ytd = (
        F.sum("revenue").over(ytd_window).cast(MONEY_TOTAL_TYPE).alias("fiscal_ytd")
    )
    cumulative_sales = filled.join(calendar, "date").select(
        "salesterritory", *calendar.columns, "revenue", fiscal_ytd
    )
    warehouse.replace(CUMULATIVE_SALES, cumulative_sales)
