import pytest

from starmart.operators import packed_ids
from starmart.operators.packed_ids import KeyMap
from tests.support import collect_sorted_rows

PAIR_SCHEMA = "id bigint, found bigint"
IDS = [-(2**63), -65, -64, -1, 0, 1, 5, 62, 63, 64, 5_000_000_000, 2**63 - 1]
PAIRS = [
    *zip(IDS, [7, 3, 9, -4, 2, None, 8, 1, 6, 0, 2**40, 5], strict=True),
    (None, 11),
]


@pytest.mark.parametrize("pairs", [PAIRS, []], ids=["scattered", "empty"])
def test_key_map_lookup_matches_left_join(frame, pairs):
    lookup_df = frame(PAIR_SCHEMA, *pairs)
    df = frame("id bigint", *zip([*IDS, *IDS, None, -2, 2, 65, 999]))
    result_df = KeyMap.pack(lookup_df, "id", "found").look_up(df, "id", "found")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.join(lookup_df, "id", "left")
    )


def test_pack_returns_none_for_duplicate_keys_string_keys_or_oversized_map(
    frame, monkeypatch
):
    assert KeyMap.pack(frame(PAIR_SCHEMA, (1, 2), (1, 3)), "id", "found") is None
    assert KeyMap.pack(frame("id string, found int", ("1", 2)), "id", "found") is None
    monkeypatch.setattr(packed_ids, "MAX_MAP_BYTES", 100)
    assert KeyMap.pack(frame(PAIR_SCHEMA, *PAIRS), "id", "found") is None
