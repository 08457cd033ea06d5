"""Exact monetary arithmetic and ratios that handle division by zero."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import as_column

MONEY_TOTAL_TYPE = "decimal(20,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount_expr: str) -> Column:
    """Return the exact sum of a column or SQL expression, or null if it has no non-null values.

    Amounts are summed as integer cents, which Spark aggregates about twice as fast as
    high-precision decimals. This supports totals up to 9e16.
    """
    cents_expr = f"bigint(CAST({amount_expr} AS {MONEY_TOTAL_TYPE}) * 100)"
    return F.expr(f"CAST(sum({cents_expr}) * 0.01 AS {MONEY_TOTAL_TYPE})")


def money_sum_or_zero(amount_expr: str) -> Column:
    """Like ``money_sum``, but return zero instead of null."""
    return zero_if_null(money_sum(amount_expr))


def build_sum_aggregates(money: Sequence[str], counts: Sequence[str]) -> list[Column]:
    """Build a sum aggregate for each money and count column, aliased to the column's name."""
    money_sums = [money_sum(name).alias(name) for name in money]
    return money_sums + [F.expr(f"sum({name}) AS {name}") for name in counts]


def mean(total: Column | str, count: Column | str) -> Column:
    """Return the mean as a double. Using an exact total makes it independent of partitioning."""
    return F.try_divide(as_column(total).cast("double"), count)


def mean_to_cents(total: Column | str, count: Column | str) -> Column:
    """Return the exact mean to two decimal places, rounding half away from zero."""
    return F.try_divide(as_column(total).cast(MONEY_TOTAL_TYPE), count).cast(
        MONEY_TOTAL_TYPE
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double") * 100, as_column(denominator).cast("double")
    )
