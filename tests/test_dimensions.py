import random
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.operators.dimensions import (
    DimensionSpec,
    build_date_dimension,
    history_faults,
    build_new_versions,
    scd2_merge,
    is_valid_at,
    with_current_surrogate_key,
)
from starmart.session import checkpoint
from tests.support import sort_rows, collect_sorted_rows

SPEC = DimensionSpec("key", "id", ("name",))
DIMENSION_SCHEMA = """
    key bigint, id bigint, version int, name string, date_from timestamp_ntz, date_to timestamp_ntz
"""
MEMBER_SCHEMA = "id bigint, name string"
T1, T2, T3, T4 = (datetime(2020, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def history(frame):
    versions = [
        (1, 1, 1, "a", T1, T2),
        (2, 1, 2, "b", T2, None),
        (3, 2, 1, None, T2, None),
    ]
    return frame(DIMENSION_SCHEMA, *versions)


def test_scd2_merge_versions_changed_members_and_keeps_absent_members_current(
    frame, history
):
    members_df = frame(MEMBER_SCHEMA, (2, ""), (0, None), (None, "no id"))
    merged_df, counts = scd2_merge(history, members_df, SPEC, time_literal(T3))
    assert (counts.inserted, counts.updated) == (1, 1)
    assert collect_sorted_rows(merged_df) == [
        (1, 1, 1, "a", T1, T2),
        (2, 1, 2, "b", T2, None),
        (3, 2, 1, None, T2, T3),
        (4, 0, 1, None, T3, None),
        (5, 2, 2, "", T3, None),
    ]


@pytest.mark.parametrize(("name", "moment"), [("a", T1), ("b", T2), ("b", T3)])
def test_replayed_and_unchanged_runs_create_no_new_version(
    frame, history, name, moment
):
    assert build_new_versions(
        history, frame(MEMBER_SCHEMA, (1, name)), SPEC, time_literal(moment)
    ).isEmpty()


def test_rejects_duplicate_business_key_within_run(frame, history):
    members_df = frame(MEMBER_SCHEMA, (1, "c"), (1, "d"))
    with pytest.raises(PySparkException, match="Repeated id"):
        build_new_versions(history, members_df, SPEC, time_literal(T3)).collect()


@pytest.mark.parametrize(
    "batches", [[[T1, T2, T3, T4]], [[T1], [T2, T3], [T2, T3, T4]]]
)
@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_scd2_history_is_independent_of_batching_and_partitioning(
    frame, settings, batches, coalesce
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": coalesce})
    rng = random.Random(3)
    snapshot_rows = [
        (member_id, rng.choice([None, "a", "b"]), run_at)
        for run_at in (T1, T2, T3, T4)
        for member_id in range(60)
        if rng.random() < 0.7
    ]
    expected, current_rows = [], {}
    for member_id, name, run_at in snapshot_rows:
        previous_row = current_rows.get(member_id)
        if previous_row is None or previous_row[3] != name:
            version = 1 if previous_row is None else previous_row[2] + 1
            current_rows[member_id] = [
                len(expected) + 1,
                member_id,
                version,
                name,
                run_at,
                None,
            ]
            expected.append(current_rows[member_id])
            if previous_row is not None:
                previous_row[5] = run_at

    members_df = frame(f"{MEMBER_SCHEMA}, seen timestamp_ntz", *snapshot_rows)
    dimension_df = frame(DIMENSION_SCHEMA)
    for run_times in batches:
        batch_df = members_df.where(F.col("seen").isin(*map(time_literal, run_times)))
        dimension_df = checkpoint(
            scd2_merge(dimension_df, batch_df, SPEC, F.col("seen"))[0]
        )
    assert collect_sorted_rows(dimension_df) == sort_rows(expected)


@pytest.mark.parametrize(
    ("versions", "fault"),
    [
        ([(1, "a", T1, T2), (2, None, T2, T3), (3, "a", T3, None)], None),
        ([(1, "a", T1, T2), (3, "b", T2, None)], "misnumbered"),
        ([(1, "a", T1, T1), (2, "b", T1, None)], "zero_length"),
        ([(1, None, T1, T2), (2, None, T2, None)], "unchanged"),
        ([(1, "a", T1, T2), (2, "b", T3, None)], "gaps"),
        ([(1, "a", T1, T2)], "gaps"),
        ([(1, "a", T1, T3), (2, "b", T2, None)], "overlaps"),
        ([(1, "a", T1, None), (2, "b", T2, None)], "overlaps"),
    ],
)
def test_scd2_history_violations_are_counted_by_type(frame, versions, fault):
    dimension_df = frame(
        DIMENSION_SCHEMA, *[(key, 7, *version) for key, version in enumerate(versions)]
    )
    counts = history_faults(dimension_df, SPEC).first().asDict()
    assert counts.pop("versions") == len(versions)
    assert counts == {name: int(name == fault) for name in counts}


def test_surrogate_key_lookup_uses_current_version_and_keeps_unmatched_rows(
    frame, history
):
    facts_df = frame("buyer bigint", [1], [9], [None])
    keyed_df = with_current_surrogate_key(facts_df, history, SPEC, "buyer", "buyerkey")
    assert collect_sorted_rows(keyed_df) == [(None, None), (1, 2), (9, None)]


@pytest.mark.parametrize(
    ("moment", "keys"), [(datetime(2019, 1, 1), [1, 3]), (T2, [2, 3])]
)
def test_exactly_one_version_is_valid_at_any_time(history, moment, keys):
    assert collect_sorted_rows(
        history.where(is_valid_at(time_literal(moment))), "key"
    ) == list(zip(keys))


def test_date_dimension_spans_full_years_including_leap_days(frame):
    dates_df = frame("day date", [date(2023, 7, 1)], [date(2024, 2, 1)], [None])
    days = collect_sorted_rows(build_date_dimension(dates_df, "day"))
    assert (len(days), days[0][0], days[-1][0]) == (731, 20230101, 20241231)
    assert (20240229, date(2024, 2, 29), 2024, 2, 29) in days
