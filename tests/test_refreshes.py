"""Tests for warehouse refresh and repair when the source changes, fails or has no new data."""

from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest

from starmart.cli import main
from starmart.jobs.gold import gold_fact_payments_load
from starmart.operators.columns import drop_audit_columns
from starmart.operators.dimensions import MergeCounts
from starmart.plans import gold, mart, model
from starmart.plans.bronze import load_bronze, load_snapshots
from starmart.plans.refresh import refresh, initialize_warehouse
from starmart.plans.repair import repair_double_load
from starmart.plans.upserts import upsert
from starmart.reports.star.summaries import has_fresh_summaries, rebuild_summaries
from starmart.session import map_concurrently, run_concurrently
from starmart.sources.archive import ExtractArchive
from starmart.sources.warehouse import Table, Warehouse
from tests.archives import EXTRACT_TIMESTAMPS, build_valid_tables, write_archive
from tests.support import InMemorySource, collect_sorted_rows

LATER_TIMESTAMP = datetime(2025, 3, 1)


def get_file_mtimes(warehouse, *folders):
    paths = (
        path for folder in folders for path in Path(warehouse.root, folder).rglob("*")
    )
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


@pytest.fixture(scope="module")
def later_archive(tmp_path_factory):
    """Write the valid archive with one additional invoice dated in the following year."""
    tables = build_valid_tables()
    overrides = {
        "invoiceid": 3,
        "invoicelineid": 4,
        "invoicedate": date(2025, 1, 9),
        "arrived_at": LATER_TIMESTAMP,
    }
    for name in model.INCREMENTAL_TABLES:
        tables[name].append(tables[name][0] | overrides)
    return write_archive(tmp_path_factory.mktemp("later"), **tables)


def test_incremental_update_matches_full_rebuild_after_every_run(
    spark, tmp_path, awkward_archive
):
    archive = ExtractArchive(spark, awkward_archive).prefetch(*model.SOURCE_TABLES)
    updated, rebuilt = (
        Warehouse(spark, f"{tmp_path}/{name}") for name in ("updated", "rebuilt")
    )
    initialize_warehouse(updated)
    (tmp_path / "rebuilt").mkdir()
    (tmp_path / "rebuilt/bronze").symlink_to(tmp_path / "updated/bronze")

    def assert_tables_match(table):
        updated_df, rebuilt_df = (
            drop_audit_columns(warehouse.read(table))
            for warehouse in (updated, rebuilt)
        )
        assert collect_sorted_rows(updated_df) == collect_sorted_rows(rebuilt_df), table

    for run_at in EXTRACT_TIMESTAMPS:
        load_bronze(updated, archive.as_of(run_at), run_at, lookback_days=400)
        run_concurrently(
            spark,
            lambda run_at=run_at: mart.update_mart(updated, run_at),
            lambda run_at=run_at: mart.rebuild_mart(rebuilt, run_at),
        )
        map_concurrently(
            spark, assert_tables_match, (*model.SILVER_TABLES, *model.GOLD_TABLES)
        )


def test_update_writes_only_new_year_partition_and_is_noop_without_changes(
    spark, copy, later_archive
):
    source = ExtractArchive(spark, later_archive)
    mart.update_mart(copy, datetime(2024, 3, 1))
    rebuild_summaries(copy)
    mtimes_before = get_file_mtimes(copy, "silver", "gold")
    assert refresh(source, copy, LATER_TIMESTAMP, incremental=True).succeeded
    mtimes_after = get_file_mtimes(copy, "silver", "gold")
    changed_dirs = {
        path.parent.name for path, _ in mtimes_after.items() ^ mtimes_before.items()
    }
    assert "_year=2025" in changed_dirs and "_year=2024" not in changed_dirs
    assert not has_fresh_summaries(copy)

    load_bronze(copy, source, datetime(2025, 3, 2))
    assert set(mart.update_mart(copy, datetime(2025, 3, 2)).values()) == {
        MergeCounts(0, 0)
    }
    assert get_file_mtimes(copy, "silver", "gold") == mtimes_after


def test_next_update_recovers_from_partial_failure(spark, copy, later_archive):
    mart.update_mart(copy, datetime(2024, 3, 1))
    load_bronze(copy, ExtractArchive(spark, later_archive), LATER_TIMESTAMP)
    with mock.patch.object(gold, "extend_calendar", side_effect=OSError), pytest.raises(
        OSError
    ):
        mart.update_mart(copy, LATER_TIMESTAMP)
    mart.update_mart(copy, datetime(2025, 3, 2))
    assert collect_sorted_rows(copy.read(model.SALES_FACT.table), "saleskey") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_upsert_updates_rows_within_and_across_year_partitions(frame, warehouse):
    schema = "id int, year int, note string"
    initial_df = frame(schema, (1, 2020, "a"), (2, 2020, None), (3, 2021, "c"))
    table = Table("gold", "notes", initial_df.schema, hidden={model.YEAR: "year"})
    warehouse.replace(table, initial_df)
    updates_df = frame(
        schema, (1, 2020, None), (2, 2020, None), (4, 2020, "d"), (5, 2022, "e")
    )
    assert upsert(warehouse, table, "id", updates_df) == MergeCounts(2, 1)
    assert upsert(warehouse, table, "id", frame(schema, (3, 2022, "c"))) == MergeCounts(
        0, 1
    )
    assert collect_sorted_rows(warehouse.read(table)) == sorted(
        [*collect_sorted_rows(updates_df), (3, 2022, "c")]
    )


def test_failed_table_load_blocks_gold_until_reloaded(spark, tmp_path, copy, caplog):
    tables = build_valid_tables()
    # The later extract is deliberately invalid: it contains a duplicate personid.
    tables["people"] += [{"personid": 2, "extracted_at": LATER_TIMESTAMP}] * 2
    mtimes_before = get_file_mtimes(copy, "silver", "gold")
    run_at_args = ["--run-at", LATER_TIMESTAMP.isoformat()]
    invalid_archive = write_archive(tmp_path / "damaged", **tables)
    assert (
        main(["refresh", copy.root, "--archive", invalid_archive, *run_at_args], spark)
        == 1
    )
    assert (
        "load again: people" in caplog.text
        and get_file_mtimes(copy, "silver", "gold") == mtimes_before
    )

    tables["people"][-1] = tables["people"][0] | {"extracted_at": LATER_TIMESTAMP}
    fixed_archive = write_archive(tmp_path / "mended", **tables)
    assert (
        main(["refresh", copy.root, "--archive", fixed_archive, *run_at_args], spark)
        == 0
    )
    assert collect_sorted_rows(copy.read(model.EMPLOYEE.table), "personid") == [
        (1,),
        (2,),
    ]


def test_lookup_list_missing_from_combined_table_is_not_deleted(
    spark, copy, sound_archive
):
    lookups_df = ExtractArchive(spark, sound_archive).read("lookups")
    (entry,) = load_snapshots(
        copy,
        InMemorySource(lookups=lookups_df.where("lookupname <> 'Kiosk'")),
        LATER_TIMESTAMP,
    )
    assert (entry.rows_total, entry.rows_deleted) == (3, 0)


def test_catalog_tables_stay_current_without_reregistering(spark, copy, later_archive):
    copy.register("current_")
    source = ExtractArchive(spark, later_archive)
    reopened_warehouse = Warehouse(spark, copy.root)

    def assert_catalog_matches_storage(table):
        stored_df = copy.read(table)
        catalog_df = spark.table(f"current_{table}")
        assert sorted(catalog_df.columns) == sorted(stored_df.columns)
        assert collect_sorted_rows(
            catalog_df, *stored_df.columns
        ) == collect_sorted_rows(stored_df), table

    assert spark.table("current_gold.factsales").count() == 3
    assert spark.table("current_bronze.invoices").count() == 2
    refresh(source, reopened_warehouse, LATER_TIMESTAMP)
    assert spark.table("current_gold.factsales").count() == 4
    assert spark.table("current_bronze.invoices").count() == 3
    repair_double_load(reopened_warehouse, source, LATER_TIMESTAMP)
    map_concurrently(spark, assert_catalog_matches_storage, copy.tables())


def test_refresh_links_payments_to_current_dimension_versions(
    spark, frame, copy, sound_archive
):
    gold_fact_payments_load(spark, sound_archive, copy.root)
    archive = ExtractArchive(spark, sound_archive)
    payments_df = (
        archive.read("customertransactions")
        .drop("transactiondate")
        .fillna({"customerid": 1})
    )
    source = InMemorySource(
        customers=archive.read("customers").fillna({"customername": "Renamed"}),
        customertransactions=payments_df.selectExpr(
            "*", "DATE '2026-05-04' AS transactiondate"
        ),
    )
    refresh(source, copy, LATER_TIMESTAMP)
    assert collect_sorted_rows(
        copy.read(model.PAYMENT_FACT.table), "customerkey", "datekey"
    ) == [(2, 20260504)]
    assert {row.year for row in copy.read(model.DATE_DIMENSION).collect()} == {
        2024,
        2025,
        2026,
    }
