"""Warehouse-level operations: initialize, refresh from a source, and restore from an archive."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import functions as F

from starmart.operators.changes import SNAPSHOT_ID, build_change_log
from starmart.operators.columns import SOURCE
from starmart.plans import deliveries
from starmart.plans.bronze import IncrementalBatch, load_bronze, append_increment
from starmart.plans.checks import QualityReport, run_gate
from starmart.plans.gold import load_calendar, load_facts, merge_dimension
from starmart.plans.ledger import ERROR, LoadEntry, get_failed_tables
from starmart.plans.mart import rebuild_mart, update_mart
from starmart.plans.model import (
    BRANCH_FILES,
    DIMENSIONS,
    GOLD_TABLES,
    INVOICE_LINES,
    INVOICES,
    LEDGER,
    SNAPSHOT_TABLES,
    SOURCE_NAME,
    SOURCE_TABLES,
    STG_INVOICES,
    Dimension,
)
from starmart.plans.silver import rebuild_silver, stage_all_runs
from starmart.plans.state import (
    ArchiveState,
    BronzeState,
    CurrentState,
    last_snapshot_id,
)
from starmart.session import (
    map_concurrently,
    get_shared_dir,
    shuffles_sized_for,
    run_concurrently,
)
from starmart.sources import MissingTableError, Source
from starmart.sources.archive import EXTRACTED_AT, RUN_AT, ExtractArchive
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Name of the archive table that holds the ledger of earlier loads.
ARCHIVED_LEDGER = "load_control"


@dataclass(frozen=True)
class RefreshResult:
    """A refresh's load entries, with either its quality report or the tables that blocked it."""

    loads: list[LoadEntry]
    gate: QualityReport | None
    blocked_by: Sequence[str] = ()

    @property
    def succeeded(self) -> bool:
        """Whether every table loaded and the quality gate passed."""
        all_loaded = all(entry.status != ERROR for entry in self.loads)
        return all_loaded and not self.blocked_by and self.gate.passed


def initialize_warehouse(warehouse: Warehouse) -> None:
    """Create the ledger and the nine gold tables, leaving existing tables and rows unchanged."""
    map_concurrently(warehouse.spark, warehouse.create, (LEDGER, *GOLD_TABLES))


def refresh(
    source: Source,
    warehouse: Warehouse,
    run_at: datetime,
    lookback_days: int = 0,
    incremental: bool = False,
    despite_errors: bool = False,
) -> RefreshResult:
    """Load ``source`` through bronze, silver and gold, then run the quality gate.

    The warehouse may be empty. Silver and the facts are fully rebuilt or, if ``incremental`` is
    set, updated only where bronze changed. If the latest load of any bronze table failed, they keep
    their last good state unless ``despite_errors`` is set. A quality gate failure is reported but
    does not roll back the load. Every step is idempotent, so an interrupted refresh can be rerun
    with the same arguments.
    """
    if not any(source.has(name) for name in SOURCE_TABLES):
        raise MissingTableError(
            "The source has none of the tables that the warehouse loads"
        )
    if warehouse.exists(BRANCH_FILES):
        raise ValueError(
            f"{warehouse.root} holds branch files, whose ids are not the source's"
        )
    # The merges need the shared directory; fail fast without one rather than hours into the load.
    get_shared_dir(warehouse.spark)
    initialize_warehouse(warehouse)
    loads = load_bronze(warehouse, source, run_at, lookback_days)
    failed_tables = (
        []
        if despite_errors
        else get_failed_tables(warehouse, deliveries.ALL_EXTRACT_NAMES)
    )
    if failed_tables:
        log.error(
            "Silver and gold wait until these tables load again: %s",
            ", ".join(failed_tables),
        )
        return RefreshResult(loads, None, failed_tables)
    (update_mart if incremental else rebuild_mart)(warehouse, run_at)
    return RefreshResult(loads, run_gate(warehouse))


def restore(archive: ExtractArchive, warehouse: Warehouse, run_at: datetime) -> None:
    """Fill an empty warehouse with an archive's whole history, without replaying it run by run.

    No watermark applies, so late and undated invoices are loaded too.
    """
    if warehouse.tables():
        raise ValueError(
            f"Only an empty warehouse can be restored, and {warehouse.root} is not"
        )
    archive.prefetch(*SOURCE_TABLES)

    def restore_bronze_state() -> CurrentState:
        restore_bronze(archive, warehouse, run_at)
        return BronzeState(warehouse)

    _restore_mart_from_state(archive, warehouse, run_at, restore_bronze_state)


def restore_bronze(
    archive: ExtractArchive, warehouse: Warehouse, run_at: datetime
) -> None:
    """Restore every change log, all invoices and lines, and the archived ledger if there is one."""
    warehouse.create(LEDGER)
    full_batch = IncrementalBatch(
        archive.read(INVOICES.name), archive.read(INVOICE_LINES.name)
    )
    steps = [
        lambda: append_increment(warehouse, full_batch, run_at),
        lambda: restore_change_logs(archive, warehouse),
    ]
    if archive.has(ARCHIVED_LEDGER):
        steps.append(lambda: warehouse.append(LEDGER, archive.stored(ARCHIVED_LEDGER)))
    run_concurrently(warehouse.spark, *steps)


def restore_change_logs(
    archive: ExtractArchive,
    warehouse: Warehouse,
    table_names: Iterable[str] = SNAPSHOT_TABLES,
) -> None:
    """Append the snapshots missing from the change logs, shuffling each table's extracts once."""

    def restore_change_log(name: str) -> None:
        table = SNAPSHOT_TABLES[name]
        change_times = archive.change_times(name)
        changes = build_change_log(
            archive.stored(name), table.key, EXTRACTED_AT, change_times
        )
        last_logged_id = (
            last_snapshot_id(warehouse, table) if warehouse.exists(table.bronze) else 0
        )
        new_changes = changes.where(F.col(SNAPSHOT_ID) > last_logged_id)
        warehouse.append(
            table.bronze, new_changes.withColumn(SOURCE, F.lit(SOURCE_NAME))
        )

    map_concurrently(warehouse.spark, restore_change_log, table_names)


def restore_mart(
    archive: ExtractArchive, warehouse: Warehouse, run_at: datetime
) -> None:
    """Restore silver and gold: dimensions with full history, other tables from the latest rows."""
    _restore_mart_from_state(archive, warehouse, run_at, lambda: ArchiveState(archive))


def _restore_mart_from_state(
    archive: ExtractArchive,
    warehouse: Warehouse,
    run_at: datetime,
    state_factory: Callable[[], CurrentState],
) -> None:
    """Restore silver and gold using the state returned by ``state_factory``.

    The dimensions depend only on the archive, so they are merged concurrently with staging.
    """

    def load_staging_and_calendar() -> None:
        rebuild_silver(warehouse, state_factory(), run_at)
        load_calendar(warehouse, warehouse.read(STG_INVOICES))

    spark = warehouse.spark
    with shuffles_sized_for(spark, sum(map(archive.size_in_bytes, SOURCE_TABLES))):
        run_concurrently(
            spark,
            load_staging_and_calendar,
            lambda: restore_dimensions(archive, warehouse),
        )
        load_facts(warehouse)


def restore_dimensions(
    archive: ExtractArchive,
    warehouse: Warehouse,
    dimensions: Iterable[Dimension] = DIMENSIONS,
) -> None:
    """Merge all archived runs into the dimensions, using a single merge per dimension."""

    def merge_history(dimension: Dimension) -> None:
        staged = stage_all_runs(archive, dimension.staging)
        merge_dimension(warehouse, dimension, staged, F.col(RUN_AT))

    map_concurrently(warehouse.spark, merge_history, dimensions)
