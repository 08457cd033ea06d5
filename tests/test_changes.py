from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from starmart.operators import changes
from starmart.session import create_literal_df
from tests.support import sort_rows, collect_sorted_rows

ITEM_SCHEMA = "id bigint, name string, brand string"

names = st.sampled_from([None, "", "a", "a|b"])
snapshot_sequences = st.lists(
    st.dictionaries(st.integers(1, 5), st.tuples(names, names), min_size=1),
    min_size=2,
    max_size=5,
)


def test_diff_returns_new_values_for_upserts_and_old_values_for_deletes(frame):
    old_df = frame(ITEM_SCHEMA, (1, "a", "X"), (2, "b", None), (3, "c", "Y"))
    new_df = frame(ITEM_SCHEMA, (1, "a", "X"), (2, "b", "Z"), (4, "d", None))
    assert collect_sorted_rows(changes.snapshot_diff(new_df, old_df, ["id"])) == [
        (2, "b", "Z", "UPDATE"),
        (3, "c", "Y", "DELETE"),
        (4, "d", None, "INSERT"),
    ]


def test_diff_detects_changes_hidden_by_string_concatenation(frame):
    old_df = frame(
        ITEM_SCHEMA, (1, None, "x"), (2, "a|b", "c"), (3, None, None), (4, "x", None)
    )
    new_df = frame(
        ITEM_SCHEMA, (1, "", "x"), (2, "a", "b|c"), (3, None, None), (4, None, "x")
    )
    assert collect_sorted_rows(changes.snapshot_diff(new_df, old_df, ["id"]), "id") == [
        (1,),
        (2,),
        (4,),
    ]


def test_diff_supports_composite_key_and_compares_only_shared_columns(frame):
    old_df = frame("id int, list string, dropped int", (1, "a", 5), (1, "b", 5))
    new_df = frame("id int, list string, added int", (1, "a", 9), (2, "a", 9))
    assert collect_sorted_rows(
        changes.snapshot_diff(new_df, old_df, ["id", "list"])
    ) == [
        (1, "b", None, "DELETE"),
        (2, "a", 9, "INSERT"),
    ]


@pytest.mark.parametrize("second_key", [1, None])
def test_diff_rejects_duplicate_or_null_key(frame, second_key):
    old_df = frame(ITEM_SCHEMA, (1, "a", None))
    new_df = frame(ITEM_SCHEMA, (1, "a", None), (second_key, "a", None))
    with pytest.raises(PySparkException, match="Null or repeated key"):
        changes.snapshot_diff(new_df, old_df, ["id"]).collect()


def test_compare_key_sets_classifies_each_distinct_key_once(frame):
    new_df = frame("id int", [1], [2], [2])
    old_df = frame("id int", [2], [3], [3])
    assert collect_sorted_rows(changes.compare_key_sets(new_df, old_df, ["id"])) == [
        (1, "added"),
        (2, "common"),
        (3, "removed"),
    ]


def test_change_times_skip_only_extracts_identical_to_previous(frame):
    extracts = [
        [(1, "x", None), (2, "a", "b")],
        [(2, "a", "b"), (1, "x", None)],
        [(1, None, "x"), (2, "a", "b")],
        [(1, "", "x"), (2, "a", "b")],
        [(1, "", "x"), (2, "ab", "")],
        [(2, "", "x"), (1, "ab", "")],
        [(1, "x", None), (2, "a", "b")],
    ]
    extract_rows = [
        (*row, datetime(2020, 1, day))
        for day, rows in enumerate(extracts, 1)
        for row in rows
    ]
    change_times = changes.find_change_times(
        frame(f"{ITEM_SCHEMA}, taken_at timestamp_ntz", *extract_rows), "taken_at"
    )
    assert [timestamp.day for timestamp in change_times] == [1, 3, 4, 5, 6, 7]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(series=snapshot_sequences)
@example(
    series=[{1: ("a", None)}, {1: ("a", None)}, {2: ("a", None)}, {1: ("a", None)}] * 2
)
def test_change_log_matches_sequential_diffs_and_replays_to_latest_extract(
    spark, series
):
    timestamps = [datetime(2020, 1, day + 1) for day in range(len(series))]
    expected, previous, snapshot_id = [], {}, 0
    for timestamp, extract in zip(timestamps, series, strict=True):
        snapshot_id += extract != previous
        for key in extract.keys() | previous.keys():
            if extract.get(key) != previous.get(key):
                operation = "UPDATE" if key in extract else "DELETE"
                operation = operation if key in previous else "INSERT"
                expected.append(
                    (key, *(previous | extract)[key], snapshot_id, timestamp, operation)
                )
        previous = extract

    extract_rows = [
        (key, *values, timestamp)
        for timestamp, extract in zip(timestamps, series, strict=True)
        for key, values in extract.items()
    ]
    extracts_df = create_literal_df(
        spark, extract_rows, f"{ITEM_SCHEMA}, taken_at timestamp_ntz"
    )
    change_times = changes.find_change_times(extracts_df, "taken_at")
    change_log_df = changes.build_change_log(
        extracts_df, ["id"], "taken_at", change_times
    )
    assert collect_sorted_rows(change_log_df) == sort_rows(expected)
    current_df = changes.get_current_state(change_log_df, ["id"])
    assert {row.id: (row.name, row.brand) for row in current_df.collect()} == series[-1]
    expected_batch = [
        row[:3] for row in expected if row[3] == snapshot_id and row[5] != "DELETE"
    ]
    assert collect_sorted_rows(changes.get_latest_batch(change_log_df)) == sort_rows(
        expected_batch
    )
