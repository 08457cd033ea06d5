import pytest

from starmart.operators import key_sets
from starmart.operators.quality import dangling_counts, dangling_values
from starmart.plans.inspection import count_staging_orphans
from tests.support import collect_sorted_rows, count_shuffled_rows


def test_only_dangling_foreign_keys_are_shuffled(spark):
    df = spark.range(20_000, numPartitions=4).selectExpr("id AS a", "id AS b")
    counts_df = dangling_counts(
        df, {"a": spark.range(19_990), "b": spark.range(3, 20_000)}
    )
    assert count_shuffled_rows(counts_df) < 1_000
    assert collect_sorted_rows(counts_df) == [("a", 10), ("b", 3)]


@pytest.mark.parametrize(
    ("kind", "blocks"), [("bigint", 100), ("bigint", 0), ("double", 100)]
)
def test_each_foreign_key_is_validated_against_its_parent_table(
    frame, monkeypatch, kind, blocks
):
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_BLOCKS", blocks)
    child_df = frame(
        "a int, b bigint, c int", (1, 1, 1), (-2, -2, None), (-2, None, None)
    )
    parent_dfs = {
        "a": frame(f"id {kind}", (1,), (1,), (None,)),
        "b": frame(f"id {kind}", (-2,)),
        "c": frame(f"id {kind}"),
    }
    assert collect_sorted_rows(dangling_values(child_df, parent_dfs)) == [
        ("a", -2, 2),
        ("b", 1, 1),
        ("c", 1, 1),
    ]


def test_orphan_count_does_not_shuffle_sales_with_matching_customers(spark):
    sales_df = spark.range(40_000, numPartitions=4).selectExpr(
        "id % 10000 AS customerid"
    )
    orphan_count_df = count_staging_orphans(
        sales_df, spark.range(9_995).toDF("customerid")
    )
    assert count_shuffled_rows(orphan_count_df) < 1_000
    assert collect_sorted_rows(orphan_count_df) == [(20,)]
