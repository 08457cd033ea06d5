import random

import pytest

from starmart.operators import key_sets
from starmart.operators.key_sets import KeySet
from tests.support import get_final_plan, sort_rows, collect_sorted_rows

BOUNDARY_KEYS = [-(2**63), -513, -512, -65, -64, -1, 0, 63, 64, 511, 512, 2**63 - 1]


@pytest.mark.parametrize("most_blocks", [0, 100], ids=["joined", "broadcast"])
def test_membership_is_exact_with_and_without_broadcast(
    frame, settings, monkeypatch, most_blocks
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_BLOCKS", most_blocks)
    members = [*BOUNDARY_KEYS, *random.Random(3).choices(range(-600, 600), k=500)]
    lookup_keys = [None, *BOUNDARY_KEYS, *range(-1100, 1100)]
    key_set = KeySet(frame("id bigint", (None,), *zip(members)), "id")
    marked_df = key_set.mark(frame("id bigint", *zip(lookup_keys)), "found")
    assert collect_sorted_rows(marked_df) == sort_rows(
        (key, key in members) for key in lookup_keys
    )
    assert ("Broadcast" in get_final_plan(marked_df)) == bool(most_blocks)


@pytest.mark.parametrize(("kind", "one", "two"), [("int", 1, 2), ("string", "a", "b")])
def test_every_row_is_either_matched_or_unmatched(frame, kind, one, two):
    df = frame(f"n int, id {kind}", (1, one), (2, one), (3, two), (4, None))
    key_set = KeySet(df.where("n <> 3"), "id")
    empty_key_set = KeySet(df.limit(0), "id")
    assert collect_sorted_rows(key_set.matching(df)) == [(1, one), (2, one)]
    assert collect_sorted_rows(key_set.others(df)) == [(3, two), (4, None)]
    assert (
        collect_sorted_rows(empty_key_set.matching(df)),
        collect_sorted_rows(empty_key_set.others(df)),
    ) == ([], collect_sorted_rows(df))
