import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import mixing
from starmart.llm.jobs import rotating_weights
from starmart.llm.mixing import allocate_capped_shares, mix_sources, schedule_blocks
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import get_final_plan, collect_sorted_rows

DOCS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    sources = ["b"] * 120 + ["Z"] * 40 + [None] * 30 + ["é"] * 3
    return [
        (n, generate_text(n, rng.randrange(80)), source)
        for n, source in enumerate(sources)
    ]


@pytest.fixture
def shares(frame):
    def compute_targets(total, weights, caps):
        source_rows = zip(range(len(caps)), weights, caps, strict=True)
        allocated_df = allocate_capped_shares(
            frame("number int, weight double, cap long", *source_rows), total
        )
        return [
            target
            for _, target in collect_sorted_rows(allocated_df, "number", "target")
        ]

    return compute_targets


def test_redistributes_excess_share_of_capped_sources(shares):
    assert shares(100, [1, 2, 3, 4, 0], [999, 24, 999, 0, 50]) == [19, 24, 57, 0, 0]
    assert shares(100, [1, 1], [10, 20]) == [10, 20]
    assert shares(100, [1, 1, 1, 1], [10, 28, 30, 999]) == [10, 28, 30, 32]


@pytest.mark.parametrize("weight", [-1.0, np.inf, np.nan])
def test_rejects_invalid_weight(shares, weight):
    with pytest.raises(ValueError, match="Weights must"):
        shares(100, [1.0, weight], [10, 20])


def test_every_schedule_prefix_matches_target_shares(frame, monkeypatch):
    monkeypatch.setattr(mixing, "_RUN_BLOCKS", 100)
    block_counts = [700, 0, 1, 299, 1500]
    schedule_df = schedule_blocks(
        frame("number long, blocks long", *enumerate(block_counts))
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    schedule_df.where("number = 4").select(F.spark_partition_id())
                )
            )
        )
        > 4
    )
    slots = collect_sorted_rows(schedule_df)
    assert [block for block, *_ in slots] == list(range(2500))
    for source, count in enumerate(block_counts):
        assert [rank for _, number, rank in slots if number == source] == list(
            range(count)
        )
        running_count = np.cumsum([number == source for _, number, _ in slots])
        assert np.abs(running_count - np.arange(1, 2501) * count / 2500).max() < 5


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(
    frame, settings, rows
):
    usage = collect_sorted_rows(
        mix_sources(frame(DOCS_SCHEMA, *rows), rotating_weights, block_words=50).usage()
    )
    source_sizes, sampled_words = Counter(), Counter()
    for (_, text, source), (_, size, *_, words, _) in zip(rows, usage, strict=True):
        assert size == len(text.split()) and words <= 3 * size
        source_sizes[source] += size
        sampled_words[source] += words
    words_per_weight = (source_sizes.total() - 3 * source_sizes["é"]) / 4
    targets = {
        "Z": words_per_weight,
        "b": 2 * words_per_weight,
        "é": 3 * source_sizes["é"],
        None: words_per_weight,
    }
    assert sampled_words == pytest.approx(targets, abs=0.5)
    assert [row[2:4] for row in usage] == [
        (source_sizes[name], targets[name]) for *_, name in rows
    ]

    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    shuffled_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, *reversed(rows))
    ).repartition(5)
    assert (
        collect_sorted_rows(
            mix_sources(shuffled_df, rotating_weights, block_words=50).usage()
        )
        == usage
    )


def test_mix_is_unchanged_when_sources_exceed_broadcast_limit(
    frame, as_if_large, monkeypatch, rows
):
    expected = collect_sorted_rows(
        mix_sources(frame(DOCS_SCHEMA, *rows), rotating_weights, block_words=50).usage()
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    usage_df = mix_sources(
        frame(DOCS_SCHEMA, *rows), rotating_weights, block_words=50
    ).usage()
    assert collect_sorted_rows(
        usage_df
    ) == expected and "Broadcast" not in get_final_plan(usage_df)


def test_high_cardinality_sources_meet_targets(spark):
    source_expr = "if(id < 120000, format_string('host%06d', id), NULL) AS source"
    docs_df = spark.range(180_000).selectExpr(
        "id AS doc_id", "'a b c d' AS text", source_expr
    )
    usage_df = mix_sources(docs_df, rotating_weights).usage()
    words_per_weight = 720_000 / 240_001
    actual = collect_sorted_rows(usage_df.groupBy("source_size", "target").sum("taken"))
    expected_hosts = [
        (4, weight * words_per_weight, 40_000 * 3 * weight) for weight in (1, 2, 3)
    ]
    assert actual == [*expected_hosts, (240_000, words_per_weight, 3)]


def test_blocks_are_full_and_chunks_reconstruct_documents(frame, rows):
    mix = mix_sources(
        frame(DOCS_SCHEMA, *rows), {"b": 1, "é": 9}, share=0.5, block_words=50
    )
    block_sizes = Counter()
    reconstructed = defaultdict(str)
    for chunk in mix.texts().orderBy("block", "offset").collect():
        assert (chunk.offset, chunk.words) == (
            block_sizes[chunk.block],
            len(chunk.text.split()),
        )
        assert chunk.source == rows[chunk.doc_id][2] and chunk.source in ("b", "é")
        block_sizes[chunk.block] += chunk.words
        reconstructed[chunk.doc_id, chunk.epoch] += chunk.text
    assert list(block_sizes) == list(range(len(block_sizes)))
    assert sum(words != 50 for words in block_sizes.values()) <= 2
    assert all(
        rows[doc_id][1].startswith(text) for (doc_id, _), text in reconstructed.items()
    )
    assert (
        sum(rows[doc_id][1] != text for (doc_id, _), text in reconstructed.items()) <= 1
    )


def test_edge_case_rows_are_treated_as_separate_documents(frame):
    edge_cases = [
        (None, None),
        (1, " \t"),
        *[(2, " a\x0bb\xa0c\n")] * 2,
        (3, "w " * 100_000),
    ]
    mix = mix_sources(
        frame(DOCS_SCHEMA, *[(*row, None) for row in edge_cases]), rotating_weights
    )
    expected_sizes = [(None, 0), (1, 0), (2, 2), (2, 2), (3, 100_000)]
    assert collect_sorted_rows(mix.usage(), "doc_id", "size", "taken") == [
        (*row, row[1]) for row in expected_sizes
    ]
    assert collect_sorted_rows(mix.texts().groupBy("doc_id").sum("words")) == [
        (2, 4),
        (3, 100_000),
    ]


@pytest.mark.parametrize("given", [[], [(1, "", "a")]])
def test_corpus_without_words_produces_empty_mix(frame, given):
    mix = mix_sources(frame(DOCS_SCHEMA, *given), rotating_weights)
    assert collect_sorted_rows(mix.usage(), "target", "taken") == [(0, 0)] * len(given)
    assert mix.texts().collect() == []
