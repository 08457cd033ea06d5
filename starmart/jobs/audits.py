"""Audit jobs that trace revenue discrepancies between the source and the reports."""

from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.functions.numbers import money_sum, money_sum_or_zero, zero_if_null
from starmart.operators.joins import join_many_to_one, find_unmatched_keys
from starmart.plans.ledger import INITIAL_WATERMARK
from starmart.plans.state import ArchiveState, deduplicate_invoice_lines
from starmart.reports.star import SourceStar
from starmart.session import create_literal_df
from starmart.sources.archive import ARRIVED_AT, ExtractArchive


def star_totals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly invoiced totals with the sales star schema's revenue and excluded amounts.

    The star schema excludes invoices with an unknown salesperson and, from the remaining invoices,
    lines with an unknown product.
    """
    archive = ExtractArchive(spark, folder)
    archive.prefetch(
        "invoices", "invoicelines", "customers", "cities", "stockitems", "people"
    )
    unmatched_items = find_unmatched_keys(
        archive.read("invoicelines"), archive.read("stockitems"), "stockitemid"
    )
    people = archive.read("people").select(
        F.col("personid").alias("salespersonpersonid"),
        F.lit(True).alias("has_salesperson"),
    )
    lines = join_many_to_one(
        deduplicate_invoice_lines(archive.read("invoicelines")),
        unmatched_items.withColumn("is_unknown", F.lit(True)),
        "stockitemid",
    )
    invoice_totals = lines.groupBy("invoiceid").agg(
        money_sum_or_zero("extendedprice").alias("amount"),
        money_sum_or_zero(
            "if(is_unknown OR stockitemid IS NULL, 0, extendedprice)"
        ).alias("stocked"),
    )
    columns = ["invoiceid", "year", "month", "salespersonpersonid"]
    star_invoices = SourceStar(spark, archive).invoices(columns)
    invoices = join_many_to_one(star_invoices, people, "salespersonpersonid").join(
        invoice_totals, "invoiceid", "left"
    )
    return invoices.groupBy("year", "month").agg(
        F.count("*").alias("invoices"),
        F.count_if(F.isnull("amount")).alias("without_lines"),
        money_sum_or_zero("amount").alias("invoiced"),
        money_sum_or_zero("if(has_salesperson, 0, amount)").alias(
            "lost_to_salesperson"
        ),
        money_sum_or_zero("if(has_salesperson, amount - stocked, 0)").alias(
            "lost_to_product"
        ),
        money_sum_or_zero("if(has_salesperson, stocked, 0)").alias("revenue"),
    )


def watermark_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices fully or partly missed by strict-watermark loads, with the lines and revenue lost.

    ``reason`` is undated, same_day or back_dated for an invoice that is never loaded, and
    late_lines for one with lines that arrived after it was loaded. Loads are not replayed: each
    row's outcome is derived from the first run at or after its arrival.
    """
    archive = ExtractArchive(spark, folder).prefetch(
        "customers", "invoices", "invoicelines"
    )
    state = ArchiveState(archive)
    run_times = archive.run_times("customers")
    first_run_at = _find_first_run_at_or_after(F.col(ARRIVED_AT), run_times)

    def assign_run_time(invoices: DataFrame) -> DataFrame:
        return invoices.select("invoiceid", "invoicedate", first_run_at.alias("run_at"))

    watermarks = _compute_run_watermarks(
        assign_run_time(archive.read("invoices")), run_times
    )
    invoices = assign_run_time(state.read("invoices")).join(
        F.broadcast(watermarks), "run_at"
    )
    line_totals_by_run = (
        deduplicate_invoice_lines(archive.read("invoicelines"))
        .groupBy("invoiceid", first_run_at.alias("line_run_at"))
        .agg(F.count("*").alias("lines"), money_sum("extendedprice").alias("revenue"))
        .where(F.col("line_run_at").isNotNull())
    )
    invoice_date = F.col("invoicedate")
    watermark = F.col("watermark")
    reason = (
        F.when(invoice_date.isNull(), "undated")
        .when(invoice_date == watermark, "same_day")
        .when(invoice_date < watermark, "back_dated")
        .otherwise("late_lines")
    )
    never_loaded = F.col("reason") != "late_lines"
    return (
        invoices.join(line_totals_by_run, "invoiceid", "left")
        .withColumn("reason", reason)
        .withColumn("lost", never_loaded | (F.col("line_run_at") > F.col("run_at")))
        .groupBy("invoiceid", "invoicedate", "run_at", "watermark", "reason")
        .agg(
            zero_if_null(F.sum(F.when(F.col("lost"), F.col("lines")))).alias(
                "lines_lost"
            ),
            money_sum_or_zero("if(lost, revenue, 0)").alias("revenue_lost"),
        )
        .where(never_loaded | (F.col("lines_lost") > 0))
    )


def _find_first_run_at_or_after(
    arrived_at: Column, run_times: Sequence[datetime]
) -> Column:
    """Binary search ``run_times`` (sorted ascending) for the first run at or after ``arrived_at``."""
    if not run_times:
        return F.lit(None).cast("timestamp_ntz")
    if len(run_times) == 1:
        return F.when(
            arrived_at <= time_literal(run_times[0]), time_literal(run_times[0])
        )
    mid = len(run_times) // 2
    in_first_half = arrived_at <= time_literal(run_times[mid - 1])
    left, right = (
        _find_first_run_at_or_after(arrived_at, half)
        for half in (run_times[:mid], run_times[mid:])
    )
    return F.when(in_first_half, left).otherwise(right)


def _compute_run_watermarks(
    invoices: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Return each run's starting watermark: the maximum invoice date across all earlier runs."""
    max_date_by_run = dict(
        invoices.groupBy("run_at").agg(F.max("invoicedate")).collect()
    )
    max_dates = (
        max_date_by_run.get(run_at) or INITIAL_WATERMARK for run_at in run_times
    )
    run_watermarks = zip(
        run_times, accumulate(max_dates, max, initial=INITIAL_WATERMARK)
    )
    return create_literal_df(
        invoices.sparkSession, run_watermarks, "run_at timestamp_ntz, watermark date"
    )
