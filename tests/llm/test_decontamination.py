import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starmart.llm import decontamination
from starmart.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    flag_contamination,
    drop_contaminated,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_text,
    with_conflicting_columns,
    replace_words,
)
from tests.support import get_final_plan, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"
ITEM_TEXT = generate_text(1, 30)


def reference_window_matches(doc, item):
    """Yield an overlap for each alignment with at least 11 matching words in a 13-word window.

    Items of 7 to 10 words must match in full, and shorter items are ignored.
    """
    doc, item = doc.split(), item.split()
    for offset in range(-len(item), len(doc)) if len(item) >= 7 else ():
        positions = range(max(offset, 0), min(len(doc), offset + len(item)))
        matches = [pos for pos in positions if doc[pos] == item[pos - offset]]
        windows = [
            [pos for pos in matches if start <= pos < start + 13] for start in matches
        ]
        if matched_windows := [
            window for window in windows if len(window) >= min(11, len(item))
        ]:
            yield matched_windows[0][0], matched_windows[-1][-1], max(
                map(len, matched_windows)
            )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_overlaps_match_brute_force_search(
    frame, as_if_large, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(4)
    items = [
        generate_text(length, length) for length in (5, 7, 10, 11, 12, 13, 14, 25, 40)
    ]
    docs = [
        replace_words(items[5], positions) for positions in combinations(range(13), 2)
    ]
    for seed in range(100, 350):
        edited_item = replace_words(rng.choice(items), rng.sample(range(40), seed % 9))
        passage = edited_item.split()[rng.choice([0, 0, 1, 3]) :]
        docs.append(
            " ".join(
                [
                    generate_text(seed, seed % 4),
                    *passage,
                    generate_text(seed + 999, seed % 3),
                ]
            )
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        for overlap in reference_window_matches(doc, item)
    ]
    overlaps_df = find_benchmark_overlaps(
        frame(DOCS_SCHEMA, *enumerate(docs)), frame(ITEMS_SCHEMA, *enumerate(items))
    )
    assert collect_sorted_rows(overlaps_df) == sorted(expected) and 150 < len(
        expected
    ) < len(docs)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_final_plan(overlaps_df)
    )


def test_shuffle_join_spreads_skewed_passage_across_partitions(
    frame, settings, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 0)
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    shared_passage = generate_text(1, 7)
    docs = frame(DOCS_SCHEMA, *[(n, shared_passage) for n in range(3_000)])
    matches_df = decontamination._find_seed_matches(
        docs, frame(ITEMS_SCHEMA, (1, shared_passage)), OverlapRule()
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            matches_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) < 750


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_flags_and_drops_rows_by_text_despite_null_or_duplicate_ids(
    frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    contaminated_rows = [
        (1, ITEM_TEXT.upper().replace(" ", ",\n")),
        *[(2, ITEM_TEXT)] * 2,
        (None, ITEM_TEXT),
    ]
    contaminated_rows += [(3, f"{generate_text(2, 100_000)} {ITEM_TEXT}")]
    clean_rows = [
        (None, generate_text(3)),
        (2, generate_text(4)),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, *contaminated_rows, *clean_rows))
    items = frame(
        ITEMS_SCHEMA, (None, ITEM_TEXT), (None, ITEM_TEXT), (2, None), (3, "")
    )
    flagged_df = flag_contamination(docs, items).selectExpr(
        "doc_id", "contaminated", "size(overlaps)"
    )
    assert sorted(map(tuple, flagged_df.collect()), key=str) == sorted(
        [(n, True, 1) for n, _ in contaminated_rows]
        + [(n, False, 0) for n, _ in clean_rows],
        key=str,
    )
    clean_df = drop_contaminated(docs, items)
    assert (clean_df.dtypes, collect_sorted_rows(clean_df, "doc_id", "text")) == (
        docs.dtypes,
        clean_rows,
    )


def test_empty_inputs_have_no_overlaps(frame):
    assert flag_contamination(
        frame(DOCS_SCHEMA, (1, ITEM_TEXT)), frame(ITEMS_SCHEMA)
    ).collect() == [(1, False, [])]
    assert (
        flag_contamination(
            frame(DOCS_SCHEMA), frame(ITEMS_SCHEMA, (1, ITEM_TEXT))
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("#######",))
