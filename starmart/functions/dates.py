"""Date keys and time-zone-independent date and timestamp literals."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in ``yyyyMMdd`` format."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def month_start(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Return the first day of the given month."""
    return F.make_date(year, month, F.lit(1))


def year_date_range(start_year: int, end_year: int) -> tuple[Column, Column]:
    """Return the first day of ``start_year`` and the last day of ``end_year``."""
    return month_start(F.lit(start_year), F.lit(1)), F.last_day(
        month_start(F.lit(end_year), F.lit(12))
    )


def date_literal(day: date) -> Column:
    """Create a date literal."""
    return F.expr(f"DATE '{day.isoformat()}'")


def time_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. All warehouse timestamps are UTC with no time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")
