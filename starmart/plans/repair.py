"""Repair a warehouse whose invoices were loaded twice, which inflates every sales metric."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.copies import require_non_null_key
from starmart.operators.increments import rows_after_watermark
from starmart.plans import ledger, payments
from starmart.plans.bronze import extract_increment, load_increment
from starmart.plans.gold import load_calendar, load_facts
from starmart.plans.model import (
    INCREMENTAL_TABLES,
    INVOICE_FACT,
    INVOICE_LINES,
    INVOICES,
    LEDGER,
    SALES_FACT,
    STG_INVOICES,
    STG_SALES,
    SourceTable,
)
from starmart.plans.silver import rebuild_silver
from starmart.plans.state import BronzeState
from starmart.session import map_concurrently, create_literal_df, run_concurrently
from starmart.sources import MissingTableError, Source
from starmart.sources.warehouse import Warehouse

# Tables that invoices and lines flow through, keyed by their row count column in the status report.
FACT_PIPELINE_TABLES = {
    "bronze_invoices": INVOICES.bronze,
    "bronze_invoicelines": INVOICE_LINES.bronze,
    "silver_sales": STG_SALES,
    "silver_invoices": STG_INVOICES,
    "gold_sales": SALES_FACT.table,
    "gold_invoices": INVOICE_FACT.table,
}


def repair_double_load(
    warehouse: Warehouse, source: Source, run_at: datetime
) -> DataFrame:
    """Truncate and reload the fact pipeline, and return its status at each ``phase`` of the repair.

    Nothing is changed unless the source still contains every stored invoice.
    """
    _require_full_source(warehouse, source)
    before_reset = get_fact_pipeline_status(warehouse)
    reset_fact_pipeline(warehouse)
    after_reset = get_fact_pipeline_status(warehouse)
    entries = load_increment(warehouse, source, run_at)
    if not entries or any(entry.status != ledger.SUCCESS for entry in entries):
        raise RuntimeError("The invoices could not be reloaded; run the repair again")
    rebuild_facts(warehouse, run_at)
    phases = {
        "before": before_reset,
        "after": after_reset,
        "reloaded": get_fact_pipeline_status(warehouse),
    }
    count_fields = ", ".join(f"{name} bigint" for name in FACT_PIPELINE_TABLES)
    return create_literal_df(
        warehouse.spark,
        [{"phase": phase, **status} for phase, status in phases.items()],
        f"phase string, {count_fields}, ledger_rows bigint, watermark date",
    )


def _require_full_source(warehouse: Warehouse, source: Source) -> None:
    """Check that all data to reload is readable and is the full history, not a recent extract."""
    for name in INCREMENTAL_TABLES:
        if not source.has(name):
            raise MissingTableError(f"The source has no table {name} to repair from")
    full_batch = extract_increment(source, ledger.INITIAL_WATERMARK)

    def scan_and_validate(table: SourceTable, df: DataFrame) -> None:
        require_non_null_key(df, *table.key).write.format("noop").mode(
            "overwrite"
        ).save()

    stored = warehouse.read(INVOICES.bronze)
    stored = rows_after_watermark(stored, "invoicedate", ledger.INITIAL_WATERMARK)
    missing_count, *_ = run_concurrently(
        warehouse.spark,
        stored.select("invoiceid")
        .subtract(full_batch.invoices.select("invoiceid"))
        .count,
        lambda: scan_and_validate(INVOICES, full_batch.invoices),
        lambda: scan_and_validate(INVOICE_LINES, full_batch.lines),
    )
    if missing_count:
        raise ValueError(
            f"The source lacks {missing_count} stored invoices, which a repair would lose"
        )


def get_fact_pipeline_status(warehouse: Warehouse) -> dict[str, int | date]:
    """Return the row counts of the six pipeline tables and the ledger, plus the watermark."""
    tables = {**FACT_PIPELINE_TABLES, "ledger_rows": LEDGER}
    row_counts = map_concurrently(
        warehouse.spark, lambda name: warehouse.read(tables[name]).count(), tables
    )
    position = ledger.read_invoice_position(warehouse)
    return {
        **dict(zip(tables, row_counts, strict=True)),
        "watermark": position.watermark,
    }


def reset_fact_pipeline(warehouse: Warehouse) -> None:
    """Reset the watermark and truncate the six pipeline tables. This is idempotent.

    The ledger is reset first: tables truncated under the old watermark would never be backfilled.
    """
    other_loads = warehouse.read(LEDGER).where(
        ~F.col("table_name").isin(*INCREMENTAL_TABLES)
    )
    warehouse.replace(LEDGER, other_loads)
    map_concurrently(warehouse.spark, warehouse.truncate, FACT_PIPELINE_TABLES.values())


def rebuild_facts(warehouse: Warehouse, run_at: datetime) -> None:
    """Rebuild the staged facts, the calendar and the gold facts from bronze."""
    rebuild_silver(warehouse, BronzeState(warehouse), run_at, (STG_SALES, STG_INVOICES))
    run_concurrently(
        warehouse.spark,
        lambda: load_calendar(warehouse, warehouse.read(STG_INVOICES)),
        lambda: load_facts(warehouse),
    )
    payments.reload_if_present(warehouse, BronzeState(warehouse), run_at)
