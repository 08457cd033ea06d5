"""Display formatting for report metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import as_column

# Displayed in place of null values.
NULL_PLACEHOLDER = "—"


def format_money(amount: Column | str) -> Column:
    """Format as abbreviated dollars: ``$1.23M`` for millions, ``$-1.5K`` for thousands, else ``$2``."""
    value = as_column(amount).cast("double")
    formatted = (
        F.when(
            F.abs(value) >= 1e6, F.concat(F.format_number(value / 1e6, 2), F.lit("M"))
        )
        .when(
            F.abs(value) >= 1e3, F.concat(F.format_number(value / 1e3, 1), F.lit("K"))
        )
        .otherwise(F.format_number(value, 0))
    )
    return _fill_null_placeholder(F.concat(F.lit("$"), formatted))


def format_integer(number: Column | str) -> Column:
    """Truncate a number to an integer and format it with comma thousands separators."""
    return _fill_null_placeholder(F.format_number(as_column(number).cast("bigint"), 0))


def format_decimal(number: Column | str, decimal_places: int = 1) -> Column:
    """Format a number with fixed decimal places and comma thousands separators."""
    return _fill_null_placeholder(
        F.format_number(as_column(number).cast("double"), decimal_places)
    )


def _fill_null_placeholder(text: Column) -> Column:
    return F.coalesce(text, F.lit(NULL_PLACEHOLDER))
