"""Jobs that load bronze or the whole warehouse, once or for every archived run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.jobs.common import (
    DEFAULT_RUN_AT,
    generate_catalog_prefix,
    open_target_warehouse,
)
from starmart.operators.increments import FIRST_BATCH, LAST_BATCH
from starmart.operators.joins import join_many_to_one
from starmart.plans import aggregates, model
from starmart.plans.bronze import load_increment, load_snapshots
from starmart.plans.fiscal import CUMULATIVE_SALES, FiscalRules, load_cumulative_sales
from starmart.plans.gold import load_gold_from_source
from starmart.plans.inspection import catalog_inventory
from starmart.plans.overviews import summarize_facts_by_month
from starmart.plans.refresh import ARCHIVED_LEDGER, refresh, initialize_warehouse
from starmart.plans.state import ArchiveState, deduplicate_invoice_lines
from starmart.reports.dashboard import refresh_pages, sales_overview
from starmart.reports.filters import NO_FILTERS, Filters
from starmart.reports.saved_views import WATERSIDE_RETAIL
from starmart.reports.star import open_star
from starmart.reports.star.summaries import SummaryStar, rebuild_summaries
from starmart.session import checkpoint
from starmart.sources.archive import ARRIVED_AT, ExtractArchive

_LOAD_COLUMNS = ("table_name", "loaded_at")


def warehouse_setup(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Initialize a warehouse, import the archived ledger and list the tables in the catalog.

    Initialization is idempotent and preserves existing data, so it is rerun after the import.
    The catalog databases get a unique prefix to avoid name collisions with other warehouses.
    """
    warehouse = open_target_warehouse(spark, target)
    prefix = generate_catalog_prefix()
    initialize_warehouse(warehouse)
    archived_entries = ExtractArchive(spark, folder).stored(ARCHIVED_LEDGER)
    existing_entries = warehouse.read(model.LEDGER)
    warehouse.append(
        model.LEDGER,
        archived_entries.join(existing_entries, list(_LOAD_COLUMNS), "left_anti"),
    )
    initialize_warehouse(warehouse)
    warehouse.register(prefix)
    return catalog_inventory(spark, prefix)


def bronze_snapshot_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load every archived extract into the bronze change logs, in order, and return the ledger."""
    archive = ExtractArchive(spark, folder)
    warehouse = open_target_warehouse(spark, target)
    warehouse.create(model.LEDGER)
    for run_at in archive.run_times(*model.SNAPSHOT_TABLES):
        extracted_tables = [
            name for name in model.SNAPSHOT_TABLES if run_at in archive.run_times(name)
        ]
        load_snapshots(warehouse, archive.as_of(run_at), run_at, extracted_tables)
    count_columns = ["rows_total", "rows_inserted", "rows_updated", "rows_deleted"]
    ledger_df = warehouse.read(model.LEDGER)
    return ledger_df.select(
        *_LOAD_COLUMNS, "strategy", "snapshot_id", *count_columns, "status"
    )


def bronze_incremental_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load invoices and lines incrementally with a strict watermark, and return the ledger."""
    ledger_df = _run_incremental_loads(spark, folder, target, lookback_days=0)
    return ledger_df.select(
        *_LOAD_COLUMNS,
        "strategy",
        "watermark_date",
        "rows_total",
        "rows_inserted",
        "status"
    )


def incremental_load_lookback(
    spark: SparkSession, folder: str, target: str | None = None, lookback_days: int = 30
) -> DataFrame:
    """Load invoices and lines incrementally with a lookback for late rows; return the ledger."""
    ledger_df = _run_incremental_loads(spark, folder, target, lookback_days)
    return ledger_df.select(
        *_LOAD_COLUMNS, "watermark_date", "rows_total", "rows_inserted"
    )


def _run_incremental_loads(
    spark: SparkSession, folder: str, target: str | None, lookback_days: int
) -> DataFrame:
    """Run an incremental load for each archived run and return the ledger.

    Customers are extracted on every run, so their extract times serve as the run times.
    """
    archive = ExtractArchive(spark, folder)
    warehouse = open_target_warehouse(spark, target)
    warehouse.create(model.LEDGER)
    for run_at in archive.prefetch("customers", *model.INCREMENTAL_TABLES).run_times(
        "customers"
    ):
        load_increment(warehouse, archive.as_of(run_at), run_at, lookback_days)
    return warehouse.read(model.LEDGER)


def warehouse_first_load(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Refresh a warehouse from the latest source data and summarize its facts by month."""
    warehouse = open_target_warehouse(spark, target)
    refresh(
        ExtractArchive(spark, folder).prefetch(*model.SOURCE_TABLES), warehouse, run_at
    )
    return summarize_facts_by_month(warehouse).drop("unplaced")


def warehouse_repeated_refresh(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh a warehouse as of each archived run and summarize the final facts by month."""
    warehouse = open_target_warehouse(spark, target)
    archive = ExtractArchive(spark, folder).prefetch(*model.SOURCE_TABLES)
    initialize_warehouse(warehouse)
    for run_at in archive.run_times(*model.SNAPSHOT_TABLES):
        refresh(archive.as_of(run_at), warehouse, run_at)
    return summarize_facts_by_month(warehouse).drop(
        "profit", "customers", "lines_without_product"
    )


def dashboard_pages_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    filters: Filters = NO_FILTERS,
) -> DataFrame:
    """Load gold from the latest source data, then save and list all dashboard datasets."""
    warehouse = open_target_warehouse(spark, target)
    state = ArchiveState(ExtractArchive(spark, folder).prefetch(*model.SOURCE_TABLES))
    load_gold_from_source(warehouse, state, run_at)
    return refresh_pages(warehouse, filters)


def dashboard_summaries(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    filters: Filters = WATERSIDE_RETAIL,
) -> DataFrame:
    """Build summary tables over all sales and run the sales reports on them with ``filters``.

    Later reports on ``target`` read their totals from the same tables, regardless of their filters.
    """
    warehouse = open_target_warehouse(spark, target)
    state = ArchiveState(ExtractArchive(spark, folder).prefetch(*model.SOURCE_TABLES))
    load_gold_from_source(warehouse, state, run_at, [model.SALES_FACT])
    rebuild_summaries(warehouse)
    return sales_overview(spark, SummaryStar(warehouse), filters)


def fiscal_cumulative_sales(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    rules: FiscalRules | None = None,
) -> DataFrame:
    """Load a fiscal calendar and each territory's daily and fiscal year-to-date revenue."""
    warehouse = open_target_warehouse(spark, target)
    totals = open_star(spark, folder).sales_totals(["salesterritory", "invoicedate"])
    daily_revenue = totals.select(
        "salesterritory", F.col("invoicedate").alias("date"), "revenue"
    )
    load_cumulative_sales(warehouse, daily_revenue, rules or FiscalRules())
    return warehouse.read(CUMULATIVE_SALES)


def monthly_aggregate_upsert(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: datetime = datetime(2024, 7, 15),
) -> DataFrame:
    """Load monthly product totals as of ``cutoff``, then upsert the totals of later lines.

    A line is available once both it and its invoice have arrived. ``merge_action`` records the
    effect of the upsert on each row: kept, inserted or updated.
    """
    warehouse = open_target_warehouse(spark, target)
    archive = ExtractArchive(spark, folder).prefetch(*model.INCREMENTAL_TABLES)
    invoices = (
        ArchiveState(archive).read("invoices").where(F.col("invoicedate").isNotNull())
    )
    invoice_dates = invoices.select(
        "invoiceid", "invoicedate", F.col(ARRIVED_AT).alias("invoice_arrived")
    )
    lines = join_many_to_one(
        deduplicate_invoice_lines(archive.read("invoicelines")),
        invoice_dates,
        "invoiceid",
        "inner",
    )
    is_before_cutoff = F.greatest(ARRIVED_AT, "invoice_arrived") < time_literal(cutoff)
    batched_lines = lines.withColumn("batch", F.when(is_before_cutoff, 1).otherwise(2))
    totals = checkpoint(
        aggregates.aggregate_monthly_product_sales(batched_lines, per=["batch"])
    )

    table = aggregates.MONTHLY_PRODUCT_SALES
    for batch in (1, 2):
        batch_totals = totals.where(F.col("batch") == batch).drop("batch")
        aggregates.merge_totals(
            warehouse, table, batch_totals, aggregates.PRODUCT_MONTH_COLUMNS, batch
        )
    merge_action = F.when(F.col(LAST_BATCH) == 1, "kept").when(
        F.col(FIRST_BATCH) == 2, "inserted"
    )
    merged_df = warehouse.read(table).withColumn(
        "merge_action", merge_action.otherwise("updated")
    )
    return merged_df.drop(FIRST_BATCH, LAST_BATCH)
