"""Summaries of loaded data, computed from the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal
from starmart.functions.numbers import money_sum_or_zero, zero_if_null
from starmart.operators.columns import LOADED_AT, union_all
from starmart.plans import ledger, model
from starmart.plans.model import Dimension, Fact, SourceTable
from starmart.sources.warehouse import Warehouse


def summarize_load_history(
    warehouse: Warehouse, table: SourceTable, dimension: Dimension
) -> DataFrame:
    """Summarize each load of a snapshot table across the ledger, its change log and a dimension.

    Returns one row per ``loaded_at`` with the ledger's ``successes`` and ``snapshot_id``, the
    number of ``log_rows``, and the number of dimension versions ``opened`` and ``closed``. Use it
    to check that the three tables are consistent after a restart.
    """
    entries = warehouse.read(model.LEDGER).where(F.col("table_name") == table.name)
    succeeded = (F.col("status") == ledger.SUCCESS).alias("succeeded")
    versions = warehouse.read(dimension.table)
    event_times = {
        "opened": versions.select("date_from"),
        "closed": versions.select("date_to").dropna(),
    }
    if warehouse.exists(table.bronze):
        event_times["log_rows"] = warehouse.read(table.bronze).select(LOADED_AT)
    events = union_all(
        df.toDF("loaded_at").withColumn("trace", F.lit(name))
        for name, df in event_times.items()
    )
    counts = [
        F.count_if(F.col("trace") == name).alias(name)
        for name in ("log_rows", "opened", "closed")
    ]
    return (
        union_all([entries.select("loaded_at", succeeded, "snapshot_id"), events])
        .groupBy("loaded_at")
        .agg(
            F.count_if("succeeded").alias("successes"),
            F.max("snapshot_id").alias("snapshot_id"),
            *counts,
        )
    )


def summarize_bronze_by_month(warehouse: Warehouse) -> DataFrame:
    """Return monthly invoice counts, line counts and revenue in bronze, with the watermark."""
    watermark = date_literal(ledger.read_invoice_position(warehouse).watermark)
    invoice_totals = (
        warehouse.read(model.INVOICE_LINES.bronze)
        .groupBy("invoiceid")
        .agg(
            F.count("*").alias("lines"),
            money_sum_or_zero("extendedprice").alias("revenue"),
        )
    )
    return (
        warehouse.read(model.INVOICES.bronze)
        .join(invoice_totals, "invoiceid", "left")
        .groupBy(
            F.year("invoicedate").alias("year"), F.month("invoicedate").alias("month")
        )
        .agg(
            F.count("*").alias("invoices"),
            zero_if_null(F.sum("lines")).alias("lines"),
            money_sum_or_zero("revenue").alias("revenue"),
            watermark.alias("watermark"),
        )
    )


def summarize_facts_by_month(warehouse: Warehouse) -> DataFrame:
    """Return row counts, totals and unresolved keys of both facts for each month with invoices."""
    year_month = F.expr("int(datekey div 100)").alias("yearmonth")
    invoice_metrics = {
        "invoices": F.count("*"),
        "outstanding": money_sum_or_zero("outstandingbalance"),
        "customers": F.count_distinct("customerkey"),
        "unplaced": F.count_if(F.col("locationkey").isNull()),
    }
    line_metrics = {
        "lines": F.count("*"),
        "revenue": money_sum_or_zero("extendedprice"),
        "profit": money_sum_or_zero("lineprofit"),
        "lines_without_product": F.count_if(F.col("productkey").isNull()),
    }

    def aggregate_by_month(fact: Fact, metrics: dict[str, Column]) -> DataFrame:
        agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
        return warehouse.read(fact.table).groupBy(year_month).agg(*agg_exprs)

    sales = aggregate_by_month(model.SALES_FACT, line_metrics)
    monthly = aggregate_by_month(model.INVOICE_FACT, invoice_metrics).join(
        sales, "yearmonth", "left"
    )
    return monthly.withColumns(
        {name: zero_if_null(name) for name in line_metrics}
    ).select(
        F.expr("int(yearmonth div 100)").alias("year"),
        (F.col("yearmonth") % 100).alias("month"),
        "invoices",
        "lines",
        "revenue",
        "profit",
        "outstanding",
        "customers",
        "lines_without_product",
        "unplaced",
    )
