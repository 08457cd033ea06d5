import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import jobs
from starmart.llm.exact_dedup import (
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from starmart.llm.support import documents
from starmart.plain_sql import load_sql
from tests.llm.corpus import DOCS_SCHEMA, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, sort_rows, collect_sorted_rows

LONG_TEXT = generate_text(1, 40_000)
ROWS = [
    *enumerate(
        [None, "", " ", "a", "A", "a", "é", "e\u0301", "x" * 5_000, "x" * 5_001]
    ),
    *enumerate(
        [
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT[:-1],
            LONG_TEXT[:90_000] + "!" + LONG_TEXT[90_001:],
        ],
        start=20,
    ),
    *[(30 + n, f"short {n}") for n in range(12)],
    *[(50, "repeated row")] * 3,
    (50, "same id, other text"),
    (None, "a"),
    (None, "no id"),
]


def reference_exact_dedup(rows):
    seen = Counter()
    for doc_id, text in rows:
        text = text or ""
        group_ids = [
            other_id for other_id, other_text in rows if (other_text or "") == text
        ]
        keep_id = max(
            (member_id for member_id in group_ids if member_id is not None),
            default=None,
        )
        seen[doc_id, text] += 1
        is_kept = doc_id == keep_id and seen[doc_id, text] == 1
        yield doc_id, keep_id, len(group_ids), is_kept, hashlib.sha256(
            text.encode()
        ).hexdigest()


@pytest.mark.parametrize(
    "digest",
    [F.xxhash64, lambda chunk: F.xxhash64(chunk) % 2],
    ids=["usual", "colliding"],
)
def test_duplicate_groups_match_full_text_comparison(frame, as_if_large, digest):
    groups_df = find_exact_duplicates(
        with_conflicting_columns(frame(DOCS_SCHEMA, *ROWS)), 256, digest
    )
    assert collect_sorted_rows(groups_df.drop("chunks")) == sort_rows(
        reference_exact_dedup(ROWS)
    )


def test_chunks_reconstruct_text_and_realign_after_insertion(frame):
    docs = frame(DOCS_SCHEMA, (1, LONG_TEXT), (2, "new words " + LONG_TEXT), (3, ""))
    chunks_by_id = dict(
        docs.select("doc_id", split_into_chunks(F.col("text"), 512)).collect()
    )
    assert b"".join(chunks_by_id[1]) == LONG_TEXT.encode() and chunks_by_id[3] == []
    assert all(128 <= len(chunk) <= 2048 for chunk in chunks_by_id[1][:-1])
    assert len({*map(bytes, chunks_by_id[2])} - {*map(bytes, chunks_by_id[1])}) <= 3


@pytest.mark.parametrize("broadcast_keys", [0, 1_000])
def test_drop_duplicates_keeps_one_row_per_text_and_preserves_schema(
    frame, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_KEYS", broadcast_keys)
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
    ]
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, *rows))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "c"),
        (2, ""),
        (3, "a"),
        (3, "b"),
    ]


def test_empty_input_returns_no_groups(frame):
    assert find_exact_duplicates(frame(DOCS_SCHEMA)).collect() == []


def test_matches_reference_sql_on_sample_data(spark, larger_archive):
    reference_sql = load_sql("starmart.llm", "exact_duplicate_groups")
    assert_matches_sql(
        spark, jobs.exact_duplicate_groups, reference_sql, [larger_archive]
    )
