"""Test that each data quality check passes on valid data and detects an injected defect."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart.cli import main
from starmart.functions.dates import time_literal
from starmart.jobs.checks import warehouse_constraints
from starmart.operators.quality import (
    date_coverage,
    check_duplicate_current_rows,
    check_null_rates,
    reconcile_counts,
)
from starmart.plans import checks, inspection, ledger, model
from starmart.plans.gold import merge_dimension
from starmart.plans.repair import (
    get_fact_pipeline_status,
    rebuild_facts,
    reset_fact_pipeline,
)
from starmart.reports.sales import sales_kpis
from starmart.sources.json_reports import read_report
from tests.support import InMemorySource, collect_sorted_rows

LATER_TIMESTAMP = datetime(2024, 6, 1)


def get_failed_checks(warehouse, *check_names):
    selected_checks = {name: checks.VALIDATION_CHECKS[name] for name in check_names}
    report = checks.run_checks(warehouse, selected_checks, "test")
    return {(f.check_name, f.subject): f.value for f in report.with_status("FAIL")}


def test_valid_warehouse_passes_all_checks(sound_warehouse):
    report = checks.validate(sound_warehouse)
    assert {finding.status for finding in report.findings} == {"PASS"}
    assert {finding.check_name for finding in report.findings} == set(
        checks.VALIDATION_CHECKS
    )
    violations_df = inspection.find_constraint_violations(sound_warehouse)
    constraints = collect_sorted_rows(
        inspection.declared_constraints(sound_warehouse.spark)
    )
    assert collect_sorted_rows(violations_df) == [
        (*rule, 0, False) for rule in constraints
    ]


def test_merge_without_fact_reload_leaves_orphan_keys_excluded_from_reports(
    spark, frame, copy
):
    updates_df = frame(
        "stockitemid bigint, stockitemname string, brand string", (1, "Renamed", None)
    )
    merge_dimension(copy, model.PRODUCT, updates_df, time_literal(LATER_TIMESTAMP))
    assert get_failed_checks(copy, "orphan_keys") == {
        ("orphan_keys", "factsales.productkey"): 2
    }
    assert sales_kpis(spark, copy.root).first().lines == 1
    assert main(["gate", copy.root], spark) == 1


def test_detects_duplicate_and_null_business_keys(copy):
    customers_df = copy.read(model.CUSTOMER.table)
    null_key_df = customers_df.withColumn("customerid", F.lit(None).cast("bigint"))
    copy.replace(
        model.CUSTOMER.table,
        customers_df.union(customers_df).union(customers_df).union(null_key_df),
    )
    assert get_failed_checks(
        copy, "duplicate_current", "null_percent", "reconciliation"
    ) == {
        ("duplicate_current", "dimcustomer"): 1,
        ("null_percent", "dimcustomer"): 25,
        ("reconciliation", "dimcustomer"): 3,
    }
    assert collect_sorted_rows(
        inspection.find_constraint_violations(copy).where("failed"), "rule", "subject"
    ) == [
        ("not_null", "gold.dimcustomer.customerid"),
        ("one_open_row", "gold.dimcustomer.customerid"),
        ("primary_key", "gold.dimcustomer.customerkey"),
    ]


def test_detects_unmapped_keys_missing_dates_and_past_load_errors(copy):
    copy.truncate(model.DELIVERY_METHOD.table)
    copy.replace(
        model.DATE_DIMENSION, copy.read(model.DATE_DIMENSION).where("month = 1")
    )
    ledger.record(
        copy, [ledger.LoadEntry("people", "snapshot", datetime(2001, 1, 1), "ERROR")]
    )
    assert get_failed_checks(copy, "unmapped_keys", "date_coverage", "load_status") == {
        ("unmapped_keys", "factinvoices.deliverymethodkey"): 1,
        ("date_coverage", "factinvoices.datekey"): 1,
        ("date_coverage", "factsales.datekey"): 1,
        ("load_status", "bronze._load_control"): 1,
    }


def test_quality_gate_passes_with_only_warnings(spark, copy):
    copy.truncate(model.PAYMENT_METHOD.table)
    assert main(["gate", copy.root], spark) == 0
    report_df = read_report(spark, copy.report_path(checks.GATE_REPORT)).where(
        "status <> 'PASS'"
    )
    assert collect_sorted_rows(report_df, "subject", "status", "passed") == [
        ("dimpaymentmethod", "WARN", True)
    ]


def test_check_that_raises_fails_without_blocking_other_checks(copy):
    for part_file in Path(copy.root).glob("gold/dimpaymentmethod/*/*.parquet"):
        part_file.write_text("made-up corruption for this test")
    report = checks.run_gate(copy)
    failures = report.with_status("FAIL")
    assert [(finding.subject, finding.value) for finding in failures] == [
        ("dimpaymentmethod", None)
    ] * 3
    assert all(finding.error for finding in failures)
    assert len(report.with_status("PASS")) == 26


def test_all_checks_fail_when_warehouse_is_missing(warehouse):
    assert {finding.status for finding in checks.validate(warehouse).findings} == {
        "FAIL"
    }


def test_repair_reverts_double_load(spark, copy, sound_archive):
    baseline_status = get_fact_pipeline_status(copy)
    for table in model.INCREMENTAL_TABLES.values():
        copy.append(table.bronze, copy.read(table.bronze))
    rebuild_facts(copy, LATER_TIMESTAMP)
    assert (
        get_fact_pipeline_status(copy)["gold_sales"]
        == 4 * baseline_status["gold_sales"]
    )
    reset_fact_pipeline(copy)
    assert get_fact_pipeline_status(copy)["watermark"] == date(1900, 1, 1)
    assert main(["repair", copy.root, "--archive", sound_archive], spark) == 0
    assert get_fact_pipeline_status(copy) == baseline_status


def test_restored_warehouse_violates_only_max_length_constraints(
    spark, awkward_archive
):
    violations_df = warehouse_constraints(spark, awkward_archive).where("failed")
    assert {row.rule for row in violations_df.collect()} == {"max_length"}


@pytest.mark.parametrize(("nulls", "failed"), [(1, False), (2, True)])
def test_null_rate_fails_strictly_above_five_percent(frame, nulls, failed):
    df = frame("id int", *[[None]] * nulls, *[[1]] * (20 - nulls))
    assert collect_sorted_rows(check_null_rates(df, ["id"])) == [
        ("id", 20, nulls, 5 * nulls, failed)
    ]


@pytest.mark.parametrize(
    ("staged", "current", "statuses"),
    [
        (100, 99, ("FAIL", "PASS")),
        (100, 102, ("FAIL", "WARN")),
        (0, 5, ("FAIL", "PASS")),
    ],
)
def test_row_count_difference_warns_strictly_above_one_percent(
    spark, staged, current, statuses
):
    reconciliation_df = reconcile_counts(spark.range(staged), spark.range(current))
    assert collect_sorted_rows(reconciliation_df) == [(staged, current, *statuses)]


def test_three_current_rows_for_one_key_count_as_one_duplicate(frame):
    dimension_df = frame(
        "id int, date_to int", *[(1, None)] * 3, (2, None), (2, 7), (None, None)
    )
    assert collect_sorted_rows(check_duplicate_current_rows(dimension_df, "id")) == [
        (5, 1, True)
    ]


def test_date_coverage_ignores_null_date_keys(frame):
    day = date(2024, 1, 1)
    facts = {
        "stale": frame("datekey int", [1], [2], [2], [None]),
        "empty": frame("datekey int"),
    }
    assert collect_sorted_rows(
        date_coverage(frame("datekey int, date date", (1, day)), facts)
    ) == [
        ("empty", day, day, 1, 0, False),
        ("stale", day, day, 1, 2, True),
    ]


def test_profiling_records_table_error_and_continues(spark, frame):
    source = InMemorySource(
        colors=frame("id int, name string", (1, "a"), (1, "b"), (2, "c"), (None, "d"))
    )
    colors, invoices = inspection.profile_source(
        spark, source, ["colors", "invoices"]
    ).collect()
    assert tuple(colors)[:9] == ("colors", "Colors", "object", 4, 2, "id", 1, 2, 50)
    assert [column.data_type for column in colors.columns] == ["integer", "text"]
    assert (invoices.kind, invoices.row_count, bool(invoices.error)) == (
        "event",
        None,
        True,
    )
