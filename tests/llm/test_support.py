import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm.support import tiles
from starmart.llm.support.calibration import PlattCalibration, sigmoid
from starmart.llm.support.components import connected_components
from starmart.llm.support.crowding import split_hot_buckets
from starmart.llm.support.sampling import SampleLimit, sample_labelled
from starmart.llm.support.skew import bloom_prefilter, with_group_aggregates
from starmart.llm.support.words import CodePointBatch
from starmart.sources.files import ScratchFolder
from tests.llm.corpus import DOCS_SCHEMA, find_connected_components
from tests.support import collect_sorted_rows


def test_word_hashes_ignore_position_case_and_punctuation():
    # The last text is deliberately invalid UTF-8.
    texts = pa.array(
        [b"ab cd", None, "ÜBER, Cd!".encode(), b"...", "über".encode() + b"\xff"]
    )
    words = CodePointBatch.of(texts).words()
    assert words.owners.tolist() == [0, 0, 2, 2, 4]
    ab, cd, uber_upper, cd_capitalized, uber_lower = words.hashes
    assert (cd, uber_upper) == (cd_capitalized, uber_lower) and ab != cd


def test_platt_calibration_recovers_true_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    calibration = PlattCalibration.fit(
        scores, rng.random(20_000) < sigmoid(2 * scores - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx((2, -1), abs=0.1)


def test_group_aggregates_spread_hot_key_across_partitions(
    spark, settings, as_if_large
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    with_size_df = with_group_aggregates(skewed_df, ["key"], "id", size=F.count("*"))
    partition_counts = collect_sorted_rows(
        with_size_df.groupBy(F.spark_partition_id().alias("task"), "size").count()
    )
    assert sum(count for _, size, count in partition_counts if size == 10_000) == 10_000
    assert max(count for _, size, count in partition_counts if size == 10_000) < 2_000


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 100)
    filtered_df = bloom_prefilter(spark.range(200_000), keys_df, "id")
    match_count, total_count = filtered_df.agg(
        F.count_if(F.col("id") % 100 == 0), F.count("*")
    ).first()
    assert match_count == 2_000 and total_count < 2_500


@pytest.mark.parametrize("task_links", [40, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, frame, task_links):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 140)]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(50)]
    with ScratchFolder(spark, "test") as scratch:
        actual = dict(
            connected_components(
                frame("a long, b long", *edges), scratch, task_links
            ).collect()
        )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert find_connected_components(actual, actual.items()) == expected
    assert not Path(scratch.path.removeprefix("file:")).exists()


def test_pairs_with_active_member_are_compared_once_in_bounded_tiles(
    frame, as_if_large
):
    members_df = frame(
        "bucket long, node long, active boolean, load long, active_load long",
        *[(1, node, node < 25, 90, 25) for node in range(90)],
        *[(2, node, node == 0, 2, 1) for node in range(2)],
    )

    def emit_pairs(rows, pairs):
        nodes = rows["node"].to_numpy()
        for left, right in pairs:
            yield pa.record_batch({"a": nodes[left], "b": nodes[right]})

    tiled_df = tiles.replicate_to_tiles(members_df, tile_side=10)
    compared_pairs = collect_sorted_rows(
        tiles.compare_in_tiles(tiled_df, emit_pairs, "a long, b long")
    )
    assert compared_pairs == sorted([*product(range(25), range(90)), (0, 0), (0, 1)])
    assert max(Counter(collect_sorted_rows(tiled_df, "bucket", "tile")).values()) < 35


def test_splits_hot_bucket_by_shared_rare_tokens(spark):
    members_df = spark.range(3_000).selectExpr(
        "-1L bucket", "id node", "true active", "1 own_load"
    )

    def with_candidate_tokens(nodes_df):
        """Add four tokens per node: two common to all, one shared with a neighbour and one unique."""
        tokens_expr = "array(-2L, -3L, node div 2, 10000 + node) AS tokens"
        return nodes_df.withColumn(
            "offer", F.expr(f"struct({tokens_expr}, 4 AS choices, 2 AS needed)")
        )

    with ScratchFolder(spark, "test") as scratch:
        split_df = split_hot_buckets(
            tiles.with_bucket_loads(members_df), with_candidate_tokens, 10, scratch
        )
        assert collect_sorted_rows(split_df, "bucket", "node", "load") == [
            (n // 2, n, 2) for n in range(3_000)
        ]


def test_sample_respects_row_and_size_limits_and_ignores_invalid_labels(frame):
    docs_df = frame(
        DOCS_SCHEMA, *[(n, "x" * 10) for n in range(200)], (200, "x" * 999), (None, "x")
    )
    label_rows = [(n, n % 2) for n in range(3, 400)] + [
        (0, None),
        (1, 7),
        (2, 0),
        (2, 1),
        (None, 1),
    ]
    labels_df = frame("doc_id bigint, good int", *label_rows)

    def sample_ids(df, limit):
        return {
            doc_id
            for doc_id, *_ in sample_labelled(df, labels_df, "good", limit).collect()
        }

    assert sample_ids(docs_df, SampleLimit(500, 9_999)) == set(range(3, 201))
    assert len(sample_ids(docs_df, SampleLimit(500, 305))) == 30
    small_sample = sample_ids(docs_df, SampleLimit(20, 9_999))
    assert len(small_sample) == 20 and small_sample == sample_ids(
        docs_df.repartition(5), SampleLimit(20, 9_999)
    )
