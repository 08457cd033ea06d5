from datetime import date, datetime
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.sql import functions as F

from starmart.plans import ledger, model
from starmart.plans.bronze import (
    append_new_rows,
    load_bronze,
    load_increment,
    load_snapshots,
)
from starmart.plans.state import BronzeState
from tests.support import InMemorySource, collect_sorted_rows

T1, T2, T3, T4 = (datetime(2020, month, 1) for month in (2, 3, 4, 5))
DAY1, DAY2, DAY3 = (date(2020, 1, day) for day in (1, 2, 3))
COUNT_COLUMNS = (
    "snapshot_id",
    "rows_total",
    "rows_inserted",
    "rows_updated",
    "rows_deleted",
)
ITEM_CHANGE_LOG = model.SNAPSHOT_TABLES["stockitems"].bronze


@pytest.fixture
def items(frame):
    return lambda *rows: InMemorySource(
        stockitems=frame("stockitemid bigint, brand string", *rows)
    )


@pytest.fixture
def sales(frame):
    """Return a factory for invoice sources with two lines per invoice and every row duplicated."""

    def make_source(*invoices):
        lines = [
            (invoice_id * 10 + n, invoice_id)
            for invoice_id, _ in invoices
            for n in (1, 2)
        ]
        return InMemorySource(
            invoices=frame("invoiceid bigint, invoicedate date", *invoices * 2),
            invoicelines=frame("invoicelineid bigint, invoiceid bigint", *lines * 2),
        )

    return make_source


def crash_before_ledger_write(load_fn, *args):
    with mock.patch.object(ledger, "record", side_effect=SystemExit), pytest.raises(
        SystemExit
    ):
        load_fn(*args)


def get_stored_ids(warehouse, table):
    return [
        row[0] for row in collect_sorted_rows(warehouse.read(table.bronze), *table.key)
    ]


def test_snapshot_loads_log_only_changes_and_maintain_current_state(warehouse, items):
    second_snapshot = [(1, "X"), (2, "Z"), (4, None)]
    snapshots = {
        T1: [(1, "X"), (2, None), (3, "Y")],
        T2: second_snapshot,
        T3: second_snapshot,
        T4: [*second_snapshot, (3, "Y")],
    }
    for run_at, rows in snapshots.items():
        load_snapshots(warehouse, items(*rows), run_at)
        assert collect_sorted_rows(BronzeState(warehouse).read("stockitems")) == sorted(
            rows
        )
    assert collect_sorted_rows(
        warehouse.read(model.LEDGER), "loaded_at", *COUNT_COLUMNS
    ) == [
        (T1, 1, 3, 3, 0, 0),
        (T2, 2, 3, 1, 1, 1),
        (T3, None, 3, 0, 0, 0),
        (T4, 3, 4, 1, 0, 0),
    ]
    assert warehouse.read(ITEM_CHANGE_LOG).count() == 7


def test_skips_repeated_or_older_run_with_warning(warehouse, items, caplog):
    load_snapshots(warehouse, items((1, "new")), T2)
    assert load_snapshots(warehouse, items((1, "new")), T2) == []
    assert load_snapshots(warehouse, items((1, "old")), T1) == []
    assert "stockitems was loaded at 2020-03-01" in caplog.text


@pytest.mark.parametrize(
    ("retried_brand", "entry"),
    [("b", (2, 2, 1, 1, 0)), ("edited meanwhile", (3, 2, 1, 2, 0))],
)
def test_retry_recovers_changes_missing_from_ledger(
    warehouse, items, retried_brand, entry
):
    load_snapshots(warehouse, items((1, "a")), T1)
    crash_before_ledger_write(load_snapshots, warehouse, items((1, "b"), (2, "c")), T2)
    load_snapshots(warehouse, items((1, retried_brand), (2, "c")), T2)
    assert collect_sorted_rows(warehouse.read(model.LEDGER), *COUNT_COLUMNS) == [
        (1, 1, 1, 0, 0),
        entry,
    ]
    assert warehouse.read(ITEM_CHANGE_LOG).count() == 1 + sum(entry[2:])
    assert collect_sorted_rows(BronzeState(warehouse).read("stockitems")) == [
        (1, retried_brand),
        (2, "c"),
    ]


def test_table_failure_is_recorded_and_other_tables_still_load(frame, warehouse, items):
    source = items((1, "a"), (1, "twice"))
    source.tables["people"] = frame("personid bigint", [1])
    load_snapshots(warehouse, source, T1)
    statuses = collect_sorted_rows(warehouse.read(model.LEDGER), "table_name", "status")
    assert statuses == [("people", "SUCCESS"), ("stockitems", "ERROR")]
    assert not BronzeState(warehouse).has("stockitems")


def test_ignores_columns_added_to_source_schema(frame, warehouse, items):
    load_snapshots(warehouse, items((1, "a")), T1)
    evolved_schema = "stockitemid bigint, colour string, brand string"
    evolved_source = InMemorySource(stockitems=frame(evolved_schema, (1, "red", "a")))
    assert load_snapshots(warehouse, evolved_source, T2)[0].snapshot_id is None
    assert "colour" not in warehouse.read(ITEM_CHANGE_LOG).columns


@pytest.mark.parametrize(
    ("lookback_days", "loaded"), [(0, [1, 2, 4]), (1, [1, 2, 3, 4])]
)
def test_late_arriving_invoice_is_loaded_only_with_lookback(
    warehouse, sales, lookback_days, loaded
):
    load_increment(warehouse, sales((1, DAY1), (2, DAY2)), T1)
    updated_source = sales((1, DAY1), (2, DAY2), (3, DAY2), (4, DAY3), (5, None))
    load_increment(warehouse, updated_source, T2, lookback_days)
    assert get_stored_ids(warehouse, model.INVOICES) == loaded
    expected_line_ids = [invoice_id * 10 + n for invoice_id in loaded for n in (1, 2)]
    assert get_stored_ids(warehouse, model.INVOICE_LINES) == expected_line_ids
    assert ledger.read_invoice_position(warehouse).watermark == DAY3


def test_retry_advances_watermark_without_duplicating_rows(warehouse, sales):
    crash_before_ledger_write(load_increment, warehouse, sales((1, DAY1)), T1)
    assert ledger.read_invoice_position(warehouse).watermark == ledger.INITIAL_WATERMARK
    load_increment(warehouse, sales((1, DAY1)), T1)
    assert get_stored_ids(warehouse, model.INVOICE_LINES) == [11, 12]
    assert ledger.read_invoice_position(warehouse).watermark == DAY1


def test_watermark_does_not_advance_until_invoice_lines_are_stored(warehouse, sales):
    source = sales((1, DAY1))
    source.tables["invoicelines"] = source.read("invoicelines").where(
        "raise_error('lost') IS NULL"
    )
    assert {entry.status for entry in load_increment(warehouse, source, T1)} == {
        "ERROR"
    }
    assert ledger.read_invoice_position(warehouse).watermark == ledger.INITIAL_WATERMARK
    load_increment(warehouse, sales((1, DAY1)), T2)
    assert get_stored_ids(warehouse, model.INVOICES) == [1]
    assert get_stored_ids(warehouse, model.INVOICE_LINES) == [11, 12]


def test_appended_files_have_disjoint_id_ranges(spark, warehouse, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = model.INVOICE_LINES.bronze
    append_new_rows(warehouse, table, spark.range(5_000).repartition(4), "id")
    by_file = warehouse.read(table).groupBy(F.input_file_name())
    id_ranges = collect_sorted_rows(
        by_file.agg(F.min("id").alias("low"), F.max("id").alias("high")), "low", "high"
    )
    assert len(id_ranges) > 4 and all(
        prev[1] < curr[0] for prev, curr in pairwise(id_ranges)
    )


def test_materialized_state_avoids_change_log_scan_and_stays_current(warehouse, items):
    load_bronze(warehouse, items((1, "a"), (2, "b")), T1)
    load_bronze(warehouse, items((1, "c"), (2, "b")), T2)
    current_df = BronzeState(warehouse).read("stockitems")
    assert all("/working/" in path for path in current_df.inputFiles())
    load_snapshots(warehouse, items((1, "c"), (3, "d")), T3)
    assert collect_sorted_rows(BronzeState(warehouse).read("stockitems")) == [
        (1, "c"),
        (3, "d"),
    ]
    load_bronze(warehouse, items(), T4)
    assert BronzeState(warehouse).read("stockitems").isEmpty()
