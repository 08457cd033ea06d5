import pytest

from starmart.operators.constraints import TableConstraints, count_violations
from tests.support import collect_sorted_rows, count_shuffled_rows


def violations(df):
    return count_violations(
        [TableConstraints("items", primary_key=df.columns)], lambda _: df
    )


def test_unique_key_is_validated_without_full_shuffle(spark, settings):
    # Disable AQE, which removes empty stages and their metrics from the plan.
    settings({"spark.sql.adaptive.enabled": "false"})
    violations_df = violations(spark.range(64_000, numPartitions=4))
    assert count_shuffled_rows(violations_df) < 2_000
    assert collect_sorted_rows(violations_df) == [("primary_key", "items.id", 0, False)]


@pytest.mark.parametrize(
    ("columns", "rows", "repeated"),
    [
        ("id bigint", [], 0),
        ("id bigint", [(None,), (None,), (-1,), (63,), (127,)], 0),
        ("id bigint", [(-1,), (-1,), (-1,), (0,), (2**63 - 1,), (2**63 - 1,)], 2),
        ("id string", [("a",), ("a",), ("b",)], 1),
        ("id int, part int", [(1, 1), (1, 2), (1, 2)], 1),
    ],
)
def test_each_duplicate_key_is_counted_once(frame, columns, rows, repeated):
    assert collect_sorted_rows(violations(frame(columns, *rows)), "violations") == [
        (repeated,)
    ]
