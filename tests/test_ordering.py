import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from starmart.operators.joins import with_group_total
from starmart.operators.ordering import (
    number_distinct_ids,
    number_in_place,
    top_n_rows,
    with_running_total,
    with_serial_numbers,
)
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def many_ranges(settings):
    """Disable AQE partition coalescing so that per-partition offsets are exercised."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize(("size", "partitions"), [(0, 1), (3, 2), (2000, 1), (2000, 7)])
def test_serial_numbers_follow_sort_order_regardless_of_partitioning(
    frame, size, partitions
):
    ids = random.Random(1).sample(range(-(10**12), 10**12), size)
    df = frame("id bigint", *zip(ids)).repartition(partitions)
    numbered_df = with_serial_numbers(df, ["id"], "serial", after=40)
    assert collect_sorted_rows(numbered_df, "serial", "id") == list(
        enumerate(sorted(ids), start=41)
    )


def test_top_n_rows_keep_positions_after_filter_and_sort(spark):
    top_df = top_n_rows(spark.range(1000, numPartitions=7), [F.desc("id")], 5)
    assert collect_sorted_rows(top_df.where("id % 2 = 0").orderBy("id")) == [
        (2, 998),
        (4, 996),
    ]


def test_rows_in_single_partition_are_numbered_in_place(spark):
    last_partition_df = spark.range(100, numPartitions=4).where("id >= 80")
    numbered_df = number_in_place(last_partition_df, [F.desc("id")], "serial", after=7)
    assert collect_sorted_rows(numbered_df) == [
        (row_id, 107 - row_id) for row_id in range(80, 100)
    ]


def test_number_distinct_ids_matches_sorted_distinct_order(frame):
    rng = random.Random(4)
    boundary_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    ids = [
        *boundary_ids,
        *range(1000, 1500),
        *rng.sample(range(-(10**15), 10**15), 300),
    ]
    pairs = [(rng.randrange(3), row_id) for row_id in ids * 3] + [
        (3, row_id) for row_id in range(128)
    ]
    df = frame("batch int, id bigint", *pairs).repartition(5)
    numbered_df = number_distinct_ids(df, "batch", "id", "serial", after=10)
    expected = [
        (serial, *pair) for serial, pair in enumerate(sorted(set(pairs)), start=11)
    ]
    assert collect_sorted_rows(numbered_df, "serial", "batch", "id") == expected


def test_running_total_splits_skewed_value_across_partitions(frame):
    rng = random.Random(2)
    random_values = [Decimal(rng.randrange(-999, 999)) / 100 for _ in range(99)]
    values = [Decimal("5.00")] * 900 + random_values
    df = frame("id int, value decimal(20,2)", *enumerate([*values, None]))
    result_df = with_running_total(df, [F.desc_nulls_last("value"), "id"], "value")
    running_totals = list(accumulate([*sorted(values, reverse=True), 0]))
    expected = [
        (position, total, running_totals[-1])
        for position, total in enumerate(running_totals, start=1)
    ]
    assert (
        collect_sorted_rows(result_df, "position", "running_total", "grand_total")
        == expected
    )
    partition_sizes = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("running_total"))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 600


def test_group_total_is_joined_to_every_row_of_salted_group(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 2990, 0, id) AS head")
    totals = dict(
        collect_sorted_rows(
            with_group_total(df, "head", "id", "total", "id"), "id", "total"
        )
    )
    assert totals == {n: sum(range(2990)) if n < 2990 else n for n in range(3000)}
