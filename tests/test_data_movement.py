"""Tests for the shuffle counts, write volume and partition sizes of warehouse loads."""

import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart.jobs.common import DEFAULT_RUN_AT
from starmart.operators.copies import mark_new_rows
from starmart.operators.dimensions import MergeCounts
from starmart.operators.increments import filter_by_parent_keys
from starmart.plans import model
from starmart.plans.bronze import append_new_rows
from starmart.plans.gold import load_facts
from starmart.plans.refresh import refresh, restore_bronze
from starmart.plans.repair import repair_double_load
from starmart.plans.upserts import upsert
from starmart.reports.star.summaries import SUMMARIES, rebuild_summaries
from starmart.sources.archive import ExtractArchive
from starmart.sources.warehouse import Table, Warehouse
from tests.support import get_final_plan, collect_sorted_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SCAN_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def get_shuffle_keys(plan):
    """Return the first partitioning key of each shuffle in a plan, last shuffle first."""
    return re.findall(r"Exchange \w+partitioning\((\w+)", plan)


class WriteRecorder(Warehouse):
    """Record the shuffle keys and partition size settings of each table's latest write."""

    def __init__(self, warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self.shuffles, self.sizes = {}, defaultdict(dict)

    def append(self, table, df):
        super().append(table, self._noted(table, df))

    def replace(self, table, df, built_from=()):
        super().replace(table, self._noted(table, df), built_from)

    def overwrite_partitions(self, table, df):
        super().overwrite_partitions(table, self._noted(table, df))

    def _noted(self, table, df):
        self.shuffles[table] = get_shuffle_keys(
            df._jdf.queryExecution().executedPlan().toString()
        )
        for conf_key in (SCAN_SIZE_KEY, SHUFFLE_SIZE_KEY):
            self.sizes[table][conf_key] = self.spark.conf.get(conf_key)
        return df


def test_upsert_does_not_shuffle_unchanged_rows(spark, warehouse, settings):
    settings(NO_BROADCAST_CONF)
    existing_df = spark.range(100).selectExpr("id", "'old' AS note")
    recorder = WriteRecorder(warehouse)
    table = Table("gold", "notes", existing_df.schema, hidden={model.YEAR: "2020"})
    recorder.replace(table, existing_df)
    updates_df = spark.range(99, 102).selectExpr("id", "'new' AS note")
    assert upsert(recorder, table, "id", updates_df) == MergeCounts(2, 1)
    assert collect_sorted_rows(recorder.read(table)) == collect_sorted_rows(
        existing_df.where("id < 99").union(updates_df)
    )
    assert {"id", model.YEAR}.isdisjoint(recorder.shuffles[table])


def test_upsert_detects_change_despite_hash_collision(frame, warehouse):
    schema = "id int, a string, b string"
    old_df = frame(schema, (1, "x", None))
    new_df = frame(schema, (1, None, "x"))
    assert collect_sorted_rows(old_df.selectExpr("hash(*)")) == collect_sorted_rows(
        new_df.selectExpr("hash(*)")
    )
    table = Table("gold", "notes", old_df.schema, hidden={model.YEAR: "2020"})
    warehouse.replace(table, old_df)
    assert upsert(warehouse, table, "id", new_df) == MergeCounts(0, 1)
    assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(new_df)


def test_facts_load_from_silver_to_gold_without_shuffle(copy):
    recorder = WriteRecorder(copy)
    load_facts(recorder)
    assert recorder.shuffles == {fact.table: [] for fact in model.FACTS}


def test_tables_use_zstd_compression(sound_warehouse):
    files = Path(sound_warehouse.root, "gold", "factsales").rglob("*.parquet")
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"ZSTD"}


def test_filter_by_parent_keys_does_not_shuffle_lines(spark, settings):
    settings(NO_BROADCAST_CONF)
    lines_df = spark.range(30).selectExpr("id", "id % 10 AS invoice")
    filtered_df = filter_by_parent_keys(
        spark.range(0, 10, 9).toDF("invoice"), lines_df, "invoice"
    )
    assert collect_sorted_rows(filtered_df) == [
        (0, 0),
        (9, 9),
        (10, 0),
        (19, 9),
        (20, 0),
        (29, 9),
    ]
    assert "invoice" not in get_shuffle_keys(get_final_plan(filtered_df))


@pytest.mark.parametrize(("given", "used"), [("1g", str(32 << 20)), ("1m", "1m")])
def test_fact_load_caps_scan_partition_size_for_sorting(
    spark, copy, settings, given, used
):
    settings({SCAN_SIZE_KEY: given})
    recorder = WriteRecorder(copy)
    load_facts(recorder)
    assert {recorder.sizes[fact.table][SCAN_SIZE_KEY] for fact in model.FACTS} == {used}
    assert spark.conf.get(SCAN_SIZE_KEY) == given


def test_repair_shuffles_reloaded_lines_once(spark, copy, sound_archive, settings):
    settings(NO_BROADCAST_CONF)
    recorder = WriteRecorder(copy)
    repair_double_load(recorder, ExtractArchive(spark, sound_archive), DEFAULT_RUN_AT)
    shuffle_keys = recorder.shuffles[model.INVOICE_LINES.bronze]
    assert [key for key in shuffle_keys if key.startswith("invoice")] == [
        "invoicelineid"
    ]


def test_batch_overlapping_existing_rows_is_shuffled_once(spark, warehouse, settings):
    settings(NO_BROADCAST_CONF)
    recorder = WriteRecorder(warehouse)
    table = Table("bronze", "items")
    recorder.replace(table, spark.range(60))
    counts = append_new_rows(
        recorder, table, spark.range(50, 80).union(spark.range(55, 90)), "id"
    )
    assert counts == {"rows_total": 40, "rows_inserted": 30}
    assert collect_sorted_rows(recorder.read(table)) == list(zip(range(90)))
    assert recorder.shuffles[table].count("id") == 1


@pytest.mark.parametrize(
    ("key", "shuffles"), [("id div 2", 1), ("if(id % 2 = 0, 1, id)", 2)]
)
def test_only_skewed_batches_are_deduplicated_before_range_partitioning(
    spark, key, shuffles
):
    batch_df = spark.range(40_000).selectExpr(f"{key} AS id")
    marked_df = mark_new_rows(batch_df, batch_df.limit(0), "id")
    plan = get_final_plan(marked_df)
    assert (
        "rangepartitioning(id" in plan and get_shuffle_keys(plan) == ["id"] * shuffles
    )
    assert marked_df.count() == 20_000


def test_initial_load_shuffles_lines_once_across_bronze_and_gold(
    spark, warehouse, sound_archive
):
    recorder = WriteRecorder(warehouse)
    assert refresh(
        ExtractArchive(spark, sound_archive), recorder, DEFAULT_RUN_AT
    ).succeeded
    assert recorder.shuffles[model.INVOICE_LINES.bronze].count("invoicelineid") == 1
    assert recorder.shuffles[model.SALES_FACT.table] == []


def test_restore_shuffles_invoices_and_lines_once(spark, warehouse, sound_archive):
    recorder = WriteRecorder(warehouse)
    restore_bronze(ExtractArchive(spark, sound_archive), recorder, DEFAULT_RUN_AT)
    for table in model.INCREMENTAL_TABLES.values():
        assert recorder.shuffles[table.bronze] == list(table.key)


def test_summary_rebuild_caps_partition_sizes(spark, copy, settings):
    settings({SCAN_SIZE_KEY: "1g", SHUFFLE_SIZE_KEY: "1g"})
    recorder = WriteRecorder(copy)
    rebuild_summaries(recorder)
    expected_sizes = {SCAN_SIZE_KEY: str(32 << 20), SHUFFLE_SIZE_KEY: str(16 << 20)}
    assert recorder.sizes == dict.fromkeys(SUMMARIES, expected_sizes)
    assert spark.conf.get(SCAN_SIZE_KEY) == spark.conf.get(SHUFFLE_SIZE_KEY) == "1g"


def test_facts_are_not_shuffled_when_dimensions_exceed_broadcast_threshold(
    copy, settings
):
    expected_rows = [collect_sorted_rows(copy.read(fact.table)) for fact in model.FACTS]
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    recorder = WriteRecorder(copy)
    load_facts(recorder)
    assert [
        collect_sorted_rows(copy.read(fact.table)) for fact in model.FACTS
    ] == expected_rows
    for fact in model.FACTS:
        assert set(fact.staging.schema.names).isdisjoint(recorder.shuffles[fact.table])
