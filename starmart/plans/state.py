"""The current state of the source tables, one row per key, used as the input to staging."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.changes import SNAPSHOT_ID, get_current_state
from starmart.operators.columns import drop_audit_columns
from starmart.operators.copies import require_non_null_key
from starmart.plans.model import (
    INVOICE_LINES,
    SNAPSHOT_TABLES,
    SOURCE_TABLES,
    SourceTable,
)
from starmart.session import map_concurrently
from starmart.sources import Source
from starmart.sources.archive import ExtractArchive
from starmart.sources.warehouse import WORKING_LAYER, Table, Warehouse


class CurrentState(Source, Protocol):
    """A source whose tables have one row per key, and which tracks their snapshot ids."""

    def snapshot_id(self, name: str) -> int:
        """Return the snapshot id of the latest load that changed a snapshot table."""

    def size_in_bytes(self, name: str) -> int:
        """Return the size of the files that a table's current rows are read from."""


class BronzeState(CurrentState):
    """The current state, read from the warehouse's bronze layer."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def has(self, name: str) -> bool:
        return self._warehouse.exists(SOURCE_TABLES[name].bronze)

    def read(self, name: str) -> DataFrame:
        if name in SNAPSHOT_TABLES:
            return read_current_rows(self._warehouse, SNAPSHOT_TABLES[name])
        return drop_audit_columns(self._warehouse.read(SOURCE_TABLES[name].bronze))

    def snapshot_id(self, name: str) -> int:
        return last_snapshot_id(self._warehouse, SNAPSHOT_TABLES[name])

    def size_in_bytes(self, name: str) -> int:
        return self._warehouse.size_in_bytes(SOURCE_TABLES[name].bronze)


class ArchiveState(CurrentState):
    """The current state, read directly from an extract archive without loading bronze first."""

    def __init__(self, archive: ExtractArchive) -> None:
        self._archive = archive

    def has(self, name: str) -> bool:
        return self._archive.has(name)

    def read(self, name: str) -> DataFrame:
        df = self._archive.read(name)
        return df if name in SNAPSHOT_TABLES else _deduplicate(df, SOURCE_TABLES[name])

    def snapshot_id(self, name: str) -> int:
        return len(self._archive.change_times(name))

    def size_in_bytes(self, name: str) -> int:
        return self._archive.size_in_bytes(name)


def deduplicate_invoice_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and drop those with a null ``invoiceid``, which could cause data skew."""
    return _deduplicate(lines.where("invoiceid IS NOT NULL"), INVOICE_LINES)


def last_snapshot_id(warehouse: Warehouse, table: SourceTable) -> int:
    """Return the latest snapshot id in a table's change log, or 0 if the log is empty."""
    return max(_list_snapshot_ids(warehouse, table), default=0)


def read_current_rows(warehouse: Warehouse, table: SourceTable) -> DataFrame:
    """Return a change log's current rows by applying newer changes to its materialized state."""
    state_df, as_of_id = _read_materialized_state(warehouse, table)
    if as_of_id == last_snapshot_id(warehouse, table):
        return state_df
    new_changes = warehouse.read(table.bronze).where(F.col(SNAPSHOT_ID) > as_of_id)
    unchanged = state_df.join(new_changes, list(table.key), "left_anti").select(
        *state_df.columns
    )
    return unchanged.unionByName(
        drop_audit_columns(get_current_state(new_changes, table.key))
    )


def materialize_current_state(warehouse: Warehouse) -> None:
    """Materialize the current rows of every change log that has new snapshots.

    All readers then share one computation instead of each scanning the full log.
    """

    def materialize(table: SourceTable) -> None:
        latest_id = last_snapshot_id(warehouse, table)
        if _read_materialized_state(warehouse, table)[1] < latest_id:
            state_table = Table(
                WORKING_LAYER, table.name, hidden={"_as_of": str(latest_id)}
            )
            warehouse.replace(
                state_table,
                read_current_rows(warehouse, table),
                built_from=[table.bronze],
            )

    loaded_tables = [
        table for table in SNAPSHOT_TABLES.values() if warehouse.exists(table.bronze)
    ]
    map_concurrently(warehouse.spark, materialize, loaded_tables)


def _read_materialized_state(
    warehouse: Warehouse, table: SourceTable
) -> tuple[DataFrame, int]:
    """Return the materialized state and its snapshot id, falling back to the first snapshot."""
    state_table = Table(WORKING_LAYER, table.name)
    if warehouse.exists(state_table) and warehouse.unchanged_inputs(state_table):
        for as_of_id in warehouse.partition_values(state_table):
            return warehouse.read(state_table), int(as_of_id)
    # The first snapshot in a change log contains only inserts, so it is already a complete state.
    first_id = min(_list_snapshot_ids(warehouse, table), default=0)
    inserts = warehouse.read(table.bronze).where(F.col(SNAPSHOT_ID) == first_id)
    return drop_audit_columns(inserts), first_id


def _list_snapshot_ids(warehouse: Warehouse, table: SourceTable) -> list[int]:
    return [int(value) for value in warehouse.partition_values(table.bronze)]


def _deduplicate(df: DataFrame, table: SourceTable) -> DataFrame:
    return require_non_null_key(df, *table.key).dropDuplicates(list(table.key))
