"""The load ledger: a control table with one row per table and load attempt.

It also determines the snapshot ID and watermark that the next load starts from.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal, time_literal
from starmart.functions.numbers import zero_if_null
from starmart.operators.columns import union_all
from starmart.operators.ordering import top_n_rows
from starmart.plans.model import INVOICES, LEDGER
from starmart.session import create_literal_df
from starmart.sources.warehouse import Warehouse

SNAPSHOT, INCREMENTAL = "snapshot", "incremental"
SUCCESS, ERROR = "SUCCESS", "ERROR"

# Status for an extract that was not delivered. No load is attempted, so no ledger entry is written.
SKIPPED = "SKIPPED"

# The watermark of a table that has never been loaded.
INITIAL_WATERMARK = date(1900, 1, 1)


@dataclass(frozen=True)
class LoadEntry:
    """A ledger row describing one load attempt."""

    table_name: str
    strategy: str
    loaded_at: datetime
    status: str = SUCCESS
    snapshot_id: int | None = None
    watermark_date: date | None = None
    rows_total: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0


@dataclass(frozen=True)
class LoadPosition:
    """The starting point for a table's next load."""

    next_snapshot_id: int
    watermark: date
    last_success: datetime | None

    def covers(self, run_at: datetime) -> bool:
        """Return whether the table was already loaded successfully at or after ``run_at``."""
        return self.last_success is not None and run_at <= self.last_success


def record(warehouse: Warehouse, entries: Sequence[LoadEntry]) -> None:
    """Append entries to the ledger as a single file, so that the write is atomic."""
    if entries:
        rows = [
            [getattr(entry, column) for column in LEDGER.schema.names]
            for entry in entries
        ]
        warehouse.append(
            LEDGER, create_literal_df(warehouse.spark, rows, LEDGER.schema).coalesce(1)
        )


def has_entry(warehouse: Warehouse, table: str, loaded_at: datetime) -> bool:
    """Return whether the ledger has a load attempt for ``table`` at exactly ``loaded_at``."""
    condition = (F.col("table_name") == table) & (
        F.col("loaded_at") == time_literal(loaded_at)
    )
    return (
        warehouse.exists(LEDGER)
        and not warehouse.read(LEDGER).where(condition).isEmpty()
    )


def read_positions(
    warehouse: Warehouse, tables: Collection[str]
) -> dict[str, LoadPosition]:
    """Read the load position of each table from the stored ledger."""
    if not warehouse.exists(LEDGER):
        return dict.fromkeys(tables, LoadPosition(1, INITIAL_WATERMARK, None))
    return collect_positions(warehouse.read(LEDGER), tables)


def read_invoice_position(warehouse: Warehouse) -> LoadPosition:
    """Read the incremental load position. Lines load with their invoices, so they need none."""
    return read_positions(warehouse, [INVOICES.name])[INVOICES.name]


def collect_positions(
    ledger_df: DataFrame, tables: Collection[str]
) -> dict[str, LoadPosition]:
    """Collect the load position of each table from ``ledger_df``."""
    rows = compute_positions(
        ledger_df.where(F.col("table_name").isin(*tables)), tables
    ).collect()
    return {name: LoadPosition(*position) for name, *position in rows}


def compute_positions(
    ledger_df: DataFrame, expected_tables: Collection[str] = ()
) -> DataFrame:
    """Compute the ``LoadPosition`` columns per table, including ``expected_tables`` never loaded.

    Snapshot IDs are never reused, regardless of status. Only successful loads advance the watermark.
    """
    expected_df = create_literal_df(
        ledger_df.sparkSession,
        [[name] for name in expected_tables],
        "table_name string",
    )
    is_success = F.col("status") == SUCCESS
    watermark = F.max(F.when(is_success, F.col("watermark_date")))
    return (
        union_all([ledger_df, expected_df])
        .groupBy("table_name")
        .agg(
            (zero_if_null(F.max("snapshot_id")) + 1).alias("next_snapshot_id"),
            F.coalesce(watermark, date_literal(INITIAL_WATERMARK)).alias("watermark"),
            F.max(F.when(is_success, F.col("loaded_at"))).alias("last_success"),
        )
    )


def get_failed_tables(warehouse: Warehouse, tables: Collection[str]) -> list[str]:
    """Return the tables whose latest attempt failed. A successful retry wins a tie on run time."""
    latest_attempt = F.max(
        F.struct("loaded_at", (F.col("status") != ERROR).alias("sound"))
    )
    attempts_df = warehouse.read(LEDGER).where(F.col("table_name").isin(*tables))
    failed_df = (
        attempts_df.groupBy("table_name")
        .agg(latest_attempt["sound"].alias("sound"))
        .where("NOT sound")
    )
    return sorted(row.table_name for row in failed_df.collect())


def get_latest_entries(ledger_df: DataFrame, n: int = 50) -> DataFrame:
    """Return the latest ``n`` attempts, ranked in ``position``, without the watermark column."""
    return top_n_rows(
        ledger_df.drop("watermark_date"), [F.desc("loaded_at"), "table_name"], n
    )


def count_attempts_by_status(ledger_df: DataFrame) -> DataFrame:
    """Count attempts by table, strategy and status. An error of any age sets ``check_failed``."""
    any_error = ledger_df.agg(F.bool_or(F.col("status") == ERROR)).scalar()
    return (
        ledger_df.groupBy("table_name", "strategy", "status")
        .agg(F.count("*").alias("n"), F.max("loaded_at").alias("last_load"))
        .withColumn("check_failed", any_error)
    )
