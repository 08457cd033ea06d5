"""Tests that the shuffle partition count scales with input size to keep per-task sorts small."""

import pytest
from pyspark.sql import functions as F

from starmart.jobs.common import DEFAULT_RUN_AT
from starmart.plans import model
from starmart.plans.refresh import restore
from starmart.plans.silver import rebuild_silver
from starmart.plans.state import BronzeState
from starmart.sources.archive import ExtractArchive

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SHUFFLE_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(autouse=True)
def too_few_partitions(settings, monkeypatch):
    settings(
        {
            SHUFFLE_PARTITIONS_KEY: "1",
            SHUFFLE_SIZE_KEY: "1g",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("starmart.session.SHUFFLE_TASK_BYTES", 4096, raising=False)
    # AQE coalesces partitions smaller than 1 MB, so lower that minimum along with the task size.
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "256"})


@pytest.mark.parametrize("lines", [5_000, 20_000])
def test_staging_partition_size_stays_bounded_as_input_grows(spark, copy, lines):
    new_lines_df = spark.range(1_000, 1_000 + lines).selectExpr(
        "id AS invoicelineid", "id AS invoiceid"
    )
    copy.append(model.INVOICE_LINES.bronze, new_lines_df)
    rebuild_silver(copy, BronzeState(copy), DEFAULT_RUN_AT, [model.STG_SALES])
    rows_per_file = (
        copy.read(model.STG_SALES).groupBy(F.input_file_name()).count().collect()
    )
    assert (
        sum(row_count for _, row_count in rows_per_file)
        == copy.read(model.INVOICE_LINES.bronze).count()
    )
    assert max(row_count for _, row_count in rows_per_file) <= 2_500
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        spark.conf.get(SHUFFLE_SIZE_KEY),
    ) == ("1", "1g")


def test_restore_scales_shuffle_partitions_for_every_layer(
    spark, warehouse, sound_archive, monkeypatch
):
    partitions_by_table = {}
    original_replace = warehouse.replace

    def replace_spy(table, rows, built_from=()):
        partitions_by_table[table] = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        original_replace(table, rows, built_from)

    monkeypatch.setattr(warehouse, "replace", replace_spy)
    restore(ExtractArchive(spark, sound_archive), warehouse, DEFAULT_RUN_AT)
    assert {table.layer for table in partitions_by_table} == {
        "bronze",
        "silver",
        "gold",
    }
    assert min(partitions_by_table.values()) > 1
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        spark.conf.get(SHUFFLE_SIZE_KEY),
    ) == ("1", "1g")
