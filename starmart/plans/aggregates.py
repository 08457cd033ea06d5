"""Aggregate tables that are updated incrementally instead of being rebuilt from the fact table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import money_sum_or_zero, zero_if_null
from starmart.operators.increments import LAST_BATCH, merge_running_totals
from starmart.sources.warehouse import GOLD, Table, Warehouse

log = logging.getLogger(__name__)

MONTHLY_PRODUCT_SALES = Table(GOLD, "monthly_product_sales")
PRODUCT_MONTH_COLUMNS = ("year", "month", "stockitemid")


def merge_totals(
    warehouse: Warehouse,
    table: Table,
    batch_totals: DataFrame,
    group_cols: Sequence[str],
    batch_id: int,
) -> None:
    """Upsert one batch's totals into an aggregate table. Batch ids must be increasing.

    The batch id is written atomically with the totals, so replaying a batch is a no-op.
    """
    existing = warehouse.read(table) if warehouse.exists(table) else None
    if (
        existing is not None
        and not existing.where(F.col(LAST_BATCH) >= batch_id).isEmpty()
    ):
        log.info("%s already holds batch %d", table, batch_id)
        return
    warehouse.replace(
        table, merge_running_totals(existing, batch_totals, group_cols, batch_id)
    )


def aggregate_monthly_product_sales(
    lines: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Sum the additive measures of dated invoice lines by ``per`` columns, month and stock item."""
    lines_with_month = lines.withColumns(
        {"year": F.year("invoicedate"), "month": F.month("invoicedate")}
    )
    return lines_with_month.groupBy(*per, *PRODUCT_MONTH_COLUMNS).agg(
        F.count("*").alias("lines"),
        zero_if_null(F.sum("quantity")).alias("quantity"),
        money_sum_or_zero("extendedprice").alias("revenue"),
        money_sum_or_zero("lineprofit").alias("profit"),
    )
