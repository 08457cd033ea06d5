"""Load the bronze layer: change logs for snapshot tables, and new invoices with their lines.

Bronze is append-only, and data is written before its ledger row. An interrupted load is safe to
rerun: it appends only the missing rows and then completes the ledger.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.changes import (
    CHANGE_OP,
    DELETE,
    SNAPSHOT_ID,
    change_count_aggregates,
    compare_snapshots,
)
from starmart.operators.columns import with_audit_columns
from starmart.operators.copies import IS_NEW, mark_new_rows
from starmart.operators.increments import (
    filter_by_parent_keys,
    key_range_predicate,
    rows_after_watermark,
)
from starmart.plans import deliveries, ledger
from starmart.plans.ledger import ERROR, INCREMENTAL, SNAPSHOT, LoadEntry, LoadPosition
from starmart.plans.model import (
    INCREMENTAL_TABLES,
    INVOICE_LINES,
    INVOICES,
    SNAPSHOT_TABLES,
    SOURCE_NAME,
    SourceTable,
)
from starmart.plans.state import (
    materialize_current_state,
    last_snapshot_id,
    read_current_rows,
)
from starmart.session import (
    checkpoint,
    map_concurrently,
    observe_metrics,
    run_concurrently,
)
from starmart.sources import Source
from starmart.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def load_bronze(
    warehouse: Warehouse, source: Source, run_at: datetime, lookback_days: int = 0
) -> list[LoadEntry]:
    """Load all bronze tables, materialize the current state, and return the new ledger entries."""
    snapshot_entries, incremental_entries = run_concurrently(
        warehouse.spark,
        lambda: load_snapshots(warehouse, source, run_at),
        lambda: load_increment(warehouse, source, run_at, lookback_days),
    )
    materialize_current_state(warehouse)
    return snapshot_entries + incremental_entries


def load_snapshots(
    warehouse: Warehouse,
    source: Source,
    run_at: datetime,
    names: Iterable[str] = SNAPSHOT_TABLES,
) -> list[LoadEntry]:
    """Append each snapshot table's changes to its change log and record every attempt.

    A table that fails is recorded as an error and does not block the others. A table is skipped
    if it is missing from the source or was already loaded by this run or a later one. Lookup lists
    that the source provides as separate tables are loaded, recorded or skipped independently.
    """
    positions = ledger.read_positions(warehouse, deliveries.ALL_EXTRACT_NAMES)

    def try_load_extract(name: str, next_snapshot_id: int) -> LoadEntry | None:
        try:
            if _is_already_loaded(positions[name], name, run_at) or not _is_available(
                source, name
            ):
                return None
            return _append_change_log(
                warehouse, deliveries.read(source, name), run_at, next_snapshot_id
            )
        except Exception:
            log.exception("Could not load the snapshot of %s", name)
            return LoadEntry(name, SNAPSHOT, run_at, ERROR)

    def load_table(table: str) -> list[LoadEntry | None]:
        next_snapshot_id = max(
            positions[name].next_snapshot_id
            for name in deliveries.possible_extract_names(table)
        )
        return [
            try_load_extract(name, next_snapshot_id)
            for name in deliveries.expected_extract_names(source, table)
        ]

    results = map_concurrently(warehouse.spark, load_table, names)
    entries = [entry for table_entries in results for entry in table_entries if entry]
    ledger.record(warehouse, entries)
    return entries


def _append_change_log(
    warehouse: Warehouse,
    extract: deliveries.SourceExtract,
    run_at: datetime,
    next_snapshot_id: int,
) -> LoadEntry:
    """Diff an extract against the current rows in its scope and append the changes.

    Existing changes from ``next_snapshot_id`` onward come from an attempt that was never recorded
    in the ledger. The current rows already reflect them, so they are not appended again, but they
    are included in the returned entry's counts.
    """
    table, current, last_id, unrecorded = extract.table, extract.rows.limit(0), 0, {}
    if warehouse.exists(table.bronze):
        current = read_current_rows(warehouse, table).where(extract.scope)
        last_id = last_snapshot_id(warehouse, table)
        if last_id >= next_snapshot_id:
            unrecorded = _count_changes_since(
                warehouse.read(table.bronze).where(extract.scope), next_snapshot_id
            )
    snapshot_id = max(next_snapshot_id, last_id + 1)

    diff, observation = observe_metrics(
        compare_snapshots(extract.rows, current, table.key),
        rows_total=F.count_if(~F.col(CHANGE_OP).eqNullSafe(DELETE)),
        changes=F.count(CHANGE_OP),
        **change_count_aggregates(),
    )
    changes = diff.where(F.col(CHANGE_OP).isNotNull())
    versioned_changes = changes.withColumn(
        SNAPSHOT_ID, F.lit(snapshot_id).cast("bigint")
    )
    warehouse.append(
        table.bronze, with_audit_columns(versioned_changes, run_at, SOURCE_NAME)
    )

    counts = {
        name: count + unrecorded.get(name, 0) for name, count in observation.get.items()
    }
    if not counts.pop("changes"):
        snapshot_id = unrecorded.get("last_id")
    return LoadEntry(extract.name, SNAPSHOT, run_at, snapshot_id=snapshot_id, **counts)


def _count_changes_since(
    change_log: DataFrame, min_snapshot_id: int
) -> dict[str, int | None]:
    metrics = {**change_count_aggregates(), "last_id": F.max(SNAPSHOT_ID)}
    agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
    return (
        change_log.where(F.col(SNAPSHOT_ID) >= min_snapshot_id)
        .agg(*agg_exprs)
        .first()
        .asDict()
    )


@dataclass(frozen=True)
class IncrementalBatch:
    """A batch of invoices and their lines, both of which may contain duplicates."""

    invoices: DataFrame
    lines: DataFrame


def extract_increment(
    source: Source, watermark: date, lookback_days: int = 0
) -> IncrementalBatch:
    """Return the invoices dated after the watermark minus ``lookback_days``, and their lines.

    Both filters are pushed down to the source, the line filter as an id range. Rows from a live
    source are checkpointed so that no invoice can appear after its lines were read, and every pass
    over the batch sees the same rows.
    """
    checkpoint_if_live = checkpoint if source.is_live else lambda df: df
    invoices = source.read(INVOICES.name)
    invoices = checkpoint_if_live(
        rows_after_watermark(invoices, "invoicedate", watermark, lookback_days)
    )
    lines = source.read(INVOICE_LINES.name)
    return IncrementalBatch(
        invoices,
        checkpoint_if_live(filter_by_parent_keys(invoices, lines, "invoiceid")),
    )


def load_increment(
    warehouse: Warehouse, source: Source, run_at: datetime, lookback_days: int = 0
) -> list[LoadEntry]:
    """Append the invoices after the ledger's watermark and their lines, and record the attempt.

    The strict watermark misses late-arriving invoices and lines added to already loaded invoices.
    Set ``lookback_days`` to re-read that many days and pick them up. No id is stored twice, and a
    null id in the batch causes the attempt to be recorded as an error.
    """
    position = ledger.read_invoice_position(warehouse)
    try:
        all_available = all(_is_available(source, name) for name in INCREMENTAL_TABLES)
        if _is_already_loaded(position, INVOICES.name, run_at) or not all_available:
            return []
        increment = extract_increment(source, position.watermark, lookback_days)
        entries = append_increment(warehouse, increment, run_at)
    except Exception:
        log.exception("Could not load the new invoices")
        entries = [
            LoadEntry(name, INCREMENTAL, run_at, ERROR) for name in INCREMENTAL_TABLES
        ]
    ledger.record(warehouse, entries)
    return entries


def append_increment(
    warehouse: Warehouse, increment: IncrementalBatch, run_at: datetime
) -> list[LoadEntry]:
    """Append a batch's new rows, and return the ledger entries for the caller to record.

    The watermark is computed over the whole batch, including rows that were already stored, so a
    retry also advances it.
    """

    def append_batch(
        table: SourceTable, batch: DataFrame, **metrics: Column
    ) -> LoadEntry:
        batch_with_audit = with_audit_columns(batch, run_at, SOURCE_NAME)
        counts = append_new_rows(
            warehouse, table.bronze, batch_with_audit, *table.key, **metrics
        )
        return LoadEntry(table.name, INCREMENTAL, run_at, **counts)

    return run_concurrently(
        warehouse.spark,
        lambda: append_batch(
            INVOICES, increment.invoices, watermark_date=F.max("invoicedate")
        ),
        lambda: append_batch(INVOICE_LINES, increment.lines),
    )


def append_new_rows(
    warehouse: Warehouse, table: Table, batch: DataFrame, key: str, **metrics: Column
) -> dict:
    """Append one row for each key not already in ``table``, creating the table if needed.

    Output files are range-partitioned by key and only existing rows in the batch's key range are
    scanned, so most files are skipped. Returns the batch's distinct key count as ``rows_total``,
    the appended row count as ``rows_inserted``, and any extra aggregate ``metrics`` of the batch.
    """
    existing = batch.limit(0)
    if warehouse.exists(table):
        existing = warehouse.read(table).where(key_range_predicate(batch, key))
    flagged, observation = observe_metrics(
        mark_new_rows(batch, existing, key),
        rows_total=F.count("*"),
        rows_inserted=F.count_if(IS_NEW),
        **metrics,
    )
    warehouse.append(table, flagged.where(IS_NEW).drop(IS_NEW))
    return observation.get


def _is_already_loaded(position: LoadPosition, name: str, run_at: datetime) -> bool:
    loaded = position.covers(run_at)
    if loaded:
        log.warning(
            "%s was loaded at %s; skipping it at %s",
            name,
            position.last_success,
            run_at,
        )
    return loaded


def _is_available(source: Source, name: str) -> bool:
    available = source.has(name)
    if not available:
        log.warning("The source has no table %s; skipping it", name)
    return available
