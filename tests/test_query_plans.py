"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart.jobs import audits, gold, staging
from starmart.jobs.common import DEFAULT_RUN_AT
from starmart.operators import joins
from starmart.operators.copies import deduplicate_by_key
from starmart.operators.joins import join_many_to_one
from starmart.plans.bronze import extract_increment, load_increment
from starmart.plans.gold import load_gold_from_source
from starmart.plans.state import ArchiveState, deduplicate_invoice_lines
from starmart.reports import customers, finance, sales
from starmart.reports.filters import Filters
from starmart.sources.archive import ExtractArchive
from tests.support import (
    InMemorySource,
    count_scanned_files,
    get_final_plan,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def as_if_large(settings):
    """Simulate large data by disabling auto-broadcast joins and lowering the skew threshold."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_splits_hot_key_with_deduplicated_lookup(spark, how):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    df = spark.range(60_000, numPartitions=8).select(
        skewed_key.alias("key"), F.xxhash64("id")
    )
    lookup_df = spark.range(60_000).select((F.col("id") % 5000).alias("key")).distinct()
    assert "skew=true" in get_final_plan(join_many_to_one(df, lookup_df, "key", how))


@pytest.mark.parametrize(
    "query",
    [
        sales.sales_lines,
        sales.top_products_per_period,
        customers.customer_pareto,
        staging.stg_fact_sales,
        staging.stg_fact_invoices,
        gold.surrogate_keys,
    ],
)
def test_unbounded_data_is_not_broadcast_or_shuffled_to_single_partition(
    spark, sample_archive, query
):
    plan = get_final_plan(query(spark, sample_archive))
    assert not re.search("Broadcast|SinglePartition|Cartesian|EvalPython", plan)


def test_per_period_rankings_apply_group_limit_before_shuffle(spark, sample_archive):
    plan = get_final_plan(sales.top_products_per_period(spark, sample_archive))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_report_pushes_down_filters_and_prunes_tables_and_columns(
    spark, sample_archive
):
    plan = get_final_plan(
        sales.revenue_by_month(spark, sample_archive, Filters(years=(2022, 2023)))
    )
    assert "GreaterThanOrEqual(invoicedate,2022-01-01)" in plan
    assert re.search(r"invoicelines.*GreaterThanOrEqual\(invoiceid,\d+\)", plan)
    assert "EqualTo(extracted_at," in plan
    assert not re.search(
        "lookups|stateprovinces|description|customername|quantity", plan
    )


def test_incremental_extract_pushes_invoice_id_range_down_to_line_scan(
    spark, sound_archive
):
    increment = extract_increment(
        ExtractArchive(spark, sound_archive), date(2024, 1, 31)
    )
    plan = get_final_plan(increment.lines)
    assert re.search(
        r"GreaterThanOrEqual\(invoiceid,2\), LessThanOrEqual\(invoiceid,2\)", plan
    )
    assert "GreaterThan(invoicedate,2024-01-31)" in plan


def test_duplicates_are_dropped_before_shuffle(spark):
    duplicates_df = spark.range(1000, numPartitions=4).selectExpr(
        "id % 2 AS key", "string(id) AS text"
    )
    assert re.search(
        r"WindowGroupLimit .* 1, Partial",
        get_final_plan(deduplicate_by_key(duplicates_df, "key")),
    )


@pytest.mark.parametrize(
    "query",
    [sales.revenue_by_month, sales.sales_kpis, audits.star_totals_reconciliation],
)
def test_unaggregated_lines_are_not_shuffled_by_product_expanded_or_rescanned(
    spark, sample_archive, query
):
    plan = get_final_plan(query(spark, sample_archive))
    assert not re.search(
        r"hashpartitioning\((productkey|stockitemid).*\n(?!.*Aggregate)", plan
    )
    assert "Expand" not in plan
    assert len(re.findall(r"FileScan.*invoicelines", plan)) == 1


def test_unknown_products_are_not_broadcast_above_key_limit(
    spark, awkward_archive, monkeypatch
):
    expected = collect_sorted_rows(sales.revenue_by_month(spark, awkward_archive))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    shuffled_df = sales.revenue_by_month(spark, awkward_archive)
    assert (
        "Broadcast" not in get_final_plan(shuffled_df)
        and collect_sorted_rows(shuffled_df) == expected
    )


def test_single_year_report_prunes_other_partitions(spark, warehouse, awkward_archive):
    state = ArchiveState(ExtractArchive(spark, awkward_archive))
    load_gold_from_source(warehouse, state, DEFAULT_RUN_AT)
    reports = {
        "factsales": sales.revenue_by_month,
        "factinvoices": finance.invoice_kpis,
    }
    for fact, report in reports.items():
        files = [
            str(path) for path in Path(warehouse.root, "gold", fact).rglob("*.parquet")
        ]
        scanned_count = count_scanned_files(
            report(spark, warehouse.root, Filters(years=(2023, 2023))), fact
        )
        assert (
            0
            < scanned_count
            == sum("_year=2023" in path for path in files)
            < len(files)
        )


@pytest.mark.parametrize(
    "line_id", ["id", "if(id % 3 = 0, 0, id)"], ids=["lines", "copies"]
)
def test_skewed_invoice_is_not_shuffled_to_single_task(spark, line_id):
    invoice_id_expr = "if(id % 3 = 0, 0, id div 5)"
    lines_df = spark.range(90_000).selectExpr(
        f"{line_id} invoicelineid", f"{invoice_id_expr} invoiceid"
    )
    plan = get_final_plan(deduplicate_invoice_lines(lines_df))
    assert "hashpartitioning(invoiceid" not in plan
    assert "partial_first" in plan


def test_heavily_duplicated_line_is_inserted_once(spark, warehouse):
    lines_df = spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS invoicelineid")
    source = InMemorySource(
        invoices=spark.range(90_000).selectExpr(
            "id invoiceid", "DATE '2024-01-01' invoicedate"
        ),
        invoicelines=lines_df.selectExpr("*", "invoicelineid div 5 AS invoiceid"),
    )
    assert load_increment(warehouse, source, DEFAULT_RUN_AT)[1].rows_inserted == 60_001
