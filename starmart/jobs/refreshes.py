"""Jobs that refresh a warehouse across archived runs and report per-run metrics."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import money_sum_or_zero
from starmart.jobs.common import (
    DEFAULT_RUN_AT,
    generate_catalog_prefix,
    open_target_warehouse,
)
from starmart.operators.columns import combine_summaries
from starmart.operators.dimensions import open_rows
from starmart.plans import model
from starmart.plans.bronze import load_bronze, load_snapshots
from starmart.plans.deliveries import LOOKUPS, SplitLookupSource
from starmart.plans.gold import load_dimensions
from starmart.plans.ledger import INITIAL_WATERMARK, SKIPPED, SNAPSHOT, LoadEntry
from starmart.plans.mart import update_mart
from starmart.plans.refresh import refresh, initialize_warehouse
from starmart.plans.repair import repair_double_load
from starmart.plans.silver import stage
from starmart.plans.state import BronzeState
from starmart.session import create_literal_df
from starmart.sources.archive import ExtractArchive
from starmart.sources.warehouse import Warehouse

_ROW_COUNT_COLUMNS = ("rows_total", "rows_inserted", "rows_updated", "rows_deleted")

# Maps each lookup list to the dimension that takes a name attribute from it.
_LOOKUP_DIMENSIONS = {
    "customercategories": model.CUSTOMER,
    "deliverymethods": model.DELIVERY_METHOD,
    "paymentmethods": model.PAYMENT_METHOD,
}

# Key metrics of a warehouse whose layers are registered in the catalog under a prefix.
KEY_METRICS_SQL = """
SELECT
  (SELECT coalesce(max(watermark_date), DATE '{initial}') FROM `{prefix}bronze`._load_control
   WHERE table_name = 'invoices' AND status = 'SUCCESS') AS watermark,
  (SELECT count(*) FROM `{prefix}gold`.factinvoices) AS invoices,
  (SELECT count(*) FROM `{prefix}gold`.factsales) AS lines,
  (SELECT count(*) FROM `{prefix}gold`.dimcustomer WHERE date_to IS NULL) AS customers,
  (SELECT coalesce(sum(extendedprice), 0) FROM `{prefix}gold`.factsales) AS revenue,
  (SELECT coalesce(sum(extendedprice), 0) FROM `{prefix}gold`.factsales
   WHERE productkey IS NOT NULL AND employeekey IS NOT NULL
     AND customerkey IS NOT NULL AND locationkey IS NOT NULL) AS star_revenue,
  (SELECT coalesce(sum(outstandingbalance), 0) FROM `{prefix}gold`.factinvoices) AS outstanding
"""


def incremental_fact_refresh(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update the facts for each archived run and count inserted, updated and unchanged rows."""
    warehouse = open_target_warehouse(spark, target)
    report_rows = []
    archive = ExtractArchive(spark, folder).prefetch(*model.SOURCE_TABLES)
    initialize_warehouse(warehouse)
    for run_at in archive.run_times(*model.SNAPSHOT_TABLES):
        load_bronze(warehouse, archive.as_of(run_at), run_at)
        for fact, counts in update_mart(warehouse, run_at).items():
            unchanged = (
                warehouse.read(fact.table).count() - counts.inserted - counts.updated
            )
            report_rows.append(
                (fact.table.name, run_at, counts.inserted, counts.updated, unchanged)
            )
    schema = (
        "fact string, run_at timestamp_ntz, inserted long, updated long, unchanged long"
    )
    return create_literal_df(spark, report_rows, schema)


def warehouse_sql_access(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Register the tables once, then query key metrics after setup, two refreshes and a repair.

    The refreshes run as of the first and last customer extracts. If ``prefix`` is omitted, the
    catalog databases get a unique prefix to avoid name collisions with other warehouses.
    """
    warehouse = open_target_warehouse(spark, target)
    report_rows = []
    prefix = generate_catalog_prefix() if prefix is None else prefix
    archive = ExtractArchive(spark, folder).prefetch(*model.SOURCE_TABLES)
    run_times = archive.run_times("customers") or [DEFAULT_RUN_AT]
    first_run_at = run_times[0]
    last_run_at = run_times[-1]
    initialize_warehouse(warehouse)
    phases = {
        "setup": partial(warehouse.register, prefix),
        "first": partial(refresh, archive.as_of(first_run_at), warehouse, first_run_at),
        "second": partial(refresh, archive.as_of(last_run_at), warehouse, last_run_at),
        "repaired": partial(
            repair_double_load, warehouse, archive.as_of(last_run_at), last_run_at
        ),
    }
    for phase, run_phase in phases.items():
        run_phase()
        metrics_df = spark.sql(
            KEY_METRICS_SQL.format(prefix=prefix, initial=INITIAL_WATERMARK)
        )
        report_rows.append((phase, *metrics_df.first()))
    schema = """
        phase string, watermark date, invoices long, lines long, customers long,
        revenue decimal(20,2), star_revenue decimal(20,2), outstanding decimal(20,2)
    """
    return create_literal_df(spark, report_rows, schema)


def replay_refreshes(archive: ExtractArchive, warehouse: Warehouse) -> DataFrame:
    """Replay each run using only that run's extracts, and report layer metrics after each refresh.

    A run is ``blocked`` if any table's latest load failed: bronze loads, but silver and gold do not.
    """
    report_rows = []
    for run_at in archive.prefetch(*model.SOURCE_TABLES).run_times(
        *model.SNAPSHOT_TABLES
    ):
        result = refresh(archive.delivered_at(run_at), warehouse, run_at)
        report_rows.append(
            (
                run_at,
                bool(result.blocked_by),
                *_compute_layer_metrics(warehouse).first(),
            )
        )
    schema = """
        run_at timestamp_ntz, blocked boolean, bronze_lines long, silver_lines long,
        gold_lines long, customers long, outstanding decimal(20,2)
    """
    return create_literal_df(warehouse.spark, report_rows, schema)


def _compute_layer_metrics(warehouse: Warehouse) -> DataFrame:
    empty_df = create_literal_df(warehouse.spark, [], "id long")
    line_dfs = [
        warehouse.read(table) if warehouse.exists(table) else empty_df
        for table in (
            model.INVOICE_LINES.bronze,
            model.STG_SALES,
            model.SALES_FACT.table,
        )
    ]
    dfs_to_count = [*line_dfs, open_rows(warehouse.read(model.CUSTOMER.table))]
    total_outstanding = money_sum_or_zero("outstandingbalance").alias("outstanding")
    return combine_summaries(
        *[
            df.agg(F.count("*").alias(f"count_{index}"))
            for index, df in enumerate(dfs_to_count)
        ],
        warehouse.read(model.INVOICE_FACT.table).agg(total_outstanding),
    )


def replay_lookup_loads(archive: ExtractArchive, warehouse: Warehouse) -> DataFrame:
    """Load customers and each lookup list separately for every run, and merge their dimensions.

    A list with no rows in a run is SKIPPED and keeps its existing entries. ``versions_closed``
    counts the changed members of the dimension that uses the list.
    """
    report_rows = []
    for run_at in archive.run_times(LOOKUPS, "customers"):
        entries = _load_lookups(archive, warehouse, run_at)
        stage_from_bronze = partial(stage, BronzeState(warehouse))
        merge_results = load_dimensions(
            warehouse, stage_from_bronze, run_at, _LOOKUP_DIMENSIONS.values()
        )
        for name in model.LOOKUP_LISTS:
            entry = entries.get(name) or LoadEntry(name, SNAPSHOT, run_at, SKIPPED)
            versions_closed = (
                merge_results[_LOOKUP_DIMENSIONS[name].table.name].updated
                if name in _LOOKUP_DIMENSIONS
                else 0
            )
            counts = [getattr(entry, column) for column in _ROW_COUNT_COLUMNS]
            report_rows.append((name, run_at, entry.status, *counts, versions_closed))
    counts = ", ".join(
        f"{column} long" for column in (*_ROW_COUNT_COLUMNS, "versions_closed")
    )
    schema = f"listname string, run_at timestamp_ntz, status string, {counts}"
    return create_literal_df(warehouse.spark, report_rows, schema)


def _load_lookups(
    archive: ExtractArchive, warehouse: Warehouse, run_at: datetime
) -> dict[str, LoadEntry]:
    source = SplitLookupSource(archive.delivered_at(run_at))
    entries = load_snapshots(warehouse, source, run_at, [LOOKUPS, "customers"])
    warehouse.create(model.SNAPSHOT_TABLES[LOOKUPS].bronze)
    return {entry.table_name: entry for entry in entries}
