"""Tests that task retries, such as after an executor loss, do not change results."""

from datetime import datetime

from pyspark import TaskContext
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.operators.dimensions import MergeCounts
from starmart.plans import model
from starmart.plans.bronze import append_new_rows
from starmart.plans.gold import merge_dimension
from starmart.session import checkpoint_and_measure, observe_metrics
from starmart.sources.warehouse import Table
from tests.support import collect_sorted_rows

ITEMS = Table("bronze", "items")


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a machine")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_retried_write_stores_and_counts_each_row_once(spark, warehouse):
    df, observation = observe_metrics(
        spark.range(500, numPartitions=4), rows=F.count("*")
    )
    warehouse.replace(ITEMS, fail_first_task_attempt(df))
    assert (observation.get, warehouse.read(ITEMS).count()) == ({"rows": 500}, 500)


def test_retried_checkpoint_stores_and_counts_each_row_once(spark):
    df = fail_first_task_attempt(spark.range(500, numPartitions=4))
    checkpointed_df, metrics = checkpoint_and_measure(df, rows=F.count("*"))
    assert (metrics, checkpointed_df.count()) == ({"rows": 500}, 500)


def test_retried_load_appends_each_new_id_once(spark, warehouse):
    warehouse.replace(ITEMS, spark.range(100))
    counts = append_new_rows(
        warehouse, ITEMS, fail_first_task_attempt(spark.range(90, 120, 1, 3)), "id"
    )
    assert counts == {"rows_total": 30, "rows_inserted": 20}
    assert collect_sorted_rows(warehouse.read(ITEMS)) == list(zip(range(120)))


def test_retried_merge_assigns_deterministic_surrogate_keys(spark, warehouse, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    members_df = spark.range(1, 301, 1, 3).selectExpr(
        "id * 7 AS paymentmethodid", "'Card' AS paymentmethodname"
    )
    run_at = time_literal(datetime(2024, 1, 1))
    counts = merge_dimension(
        warehouse, model.PAYMENT_METHOD, fail_first_task_attempt(members_df), run_at
    )
    dimension_df = warehouse.read(model.PAYMENT_METHOD.table)
    keys = collect_sorted_rows(dimension_df, "paymentmethodkey", "paymentmethodid")
    assert (counts, keys) == (
        MergeCounts(300, 0),
        [(key, key * 7) for key in range(1, 301)],
    )
