"""Revenue jobs that need data beyond the current star schemas: all lines, or dimension history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.formats import format_decimal, format_integer, format_money
from starmart.functions.numbers import (
    money_sum,
    money_sum_or_zero,
    build_sum_aggregates,
)
from starmart.operators.columns import union_all
from starmart.operators.dimensions import build_new_versions, is_valid_at
from starmart.plans.model import CUSTOMER
from starmart.plans.silver import stage_all_runs
from starmart.plans.state import ArchiveState, deduplicate_invoice_lines
from starmart.session import create_literal_df
from starmart.sources.archive import RUN_AT, ExtractArchive


def revenue_by_historic_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate yearly revenue by customer category as of the invoice date and by current category.

    Sales are pre-aggregated per customer and day to limit skew: even the largest customer
    contributes only one row per day to the join with its SCD2 versions.
    """
    archive = ExtractArchive(spark, folder)
    state = ArchiveState(
        archive.prefetch("invoices", "invoicelines", "customers", "lookups")
    )
    customer_snapshots = stage_all_runs(archive, CUSTOMER.staging)
    latest_first_window = Window.partitionBy("customerid").orderBy(F.desc("date_from"))
    versions = build_new_versions(
        None, customer_snapshots, CUSTOMER.spec, F.col(RUN_AT)
    ).withColumns(
        {
            "category_then": F.col("category"),
            "category_now": F.first("category").over(latest_first_window),
        }
    )
    agg_exprs = [
        F.sum("lines").alias("lines"),
        money_sum_or_zero("revenue").alias("revenue"),
    ]
    daily_sales = (
        deduplicate_invoice_lines(archive.read("invoicelines"))
        .groupBy("invoiceid")
        .agg(F.count("*").alias("lines"), money_sum("extendedprice").alias("revenue"))
        .join(
            state.read("invoices").where(F.col("invoicedate").isNotNull()), "invoiceid"
        )
        .groupBy("customerid", "invoicedate")
        .agg(*agg_exprs)
    )
    return (
        daily_sales.join(versions, "customerid")
        .where(is_valid_at(F.col("invoicedate").cast("timestamp_ntz")))
        .groupBy(F.year("invoicedate").alias("year"), "category_then", "category_now")
        .agg(*agg_exprs)
    )


def format_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Format revenue, quantity and profit for display, per stock item and as a grand total."""
    measures = ("extendedprice", "quantity", "lineprofit")
    agg_exprs = build_sum_aggregates(
        money=["extendedprice", "lineprofit"], counts=["quantity"]
    )
    lines = (
        ExtractArchive(spark, folder)
        .read("invoicelines")
        .dropDuplicates(["invoicelineid"])
    )
    rollup_levels = F.expr("stack(2, false, stockitemid, true, null)").alias(
        "is_total", "stockitemid"
    )
    partial_totals = (
        lines.groupBy("stockitemid").agg(*agg_exprs).select(rollup_levels, *measures)
    )
    grand_total_placeholder = create_literal_df(spark, [(True,)], "is_total boolean")
    grouped_totals = union_all([partial_totals, grand_total_placeholder]).groupBy(
        "is_total", "stockitemid"
    )
    return grouped_totals.agg(*agg_exprs).select(
        "is_total",
        "stockitemid",
        format_money("extendedprice").alias("revenue_text"),
        format_integer("quantity").alias("quantity_text"),
        format_decimal("lineprofit").alias("profit_text"),
    )
