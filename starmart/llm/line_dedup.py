"""Corpus-wide line deduplication, both exact and within a small edit distance.

Exact duplicates are collapsed first. Each distinct line is then indexed by its segments and probes
the indexes of the line lengths it could match. Candidate pairs that share a blocking key are
verified by edit distance in tiles of bounded size. Each tile returns match counts and a spanning
forest instead of its pairs, so the output stays linear regardless of how many lines are similar.
Lines with a boilerplate segment (a hot key) are indexed by their rarest finer-grained pieces instead.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.edit_distance import EditRule, banded_edit_distances
from starmart.llm.support import tiles
from starmart.llm.support.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    to_struct_array,
    enumerate_runs,
    find_sorted,
    mix,
    build_parity_sketches,
)
from starmart.llm.support.batches import apply_text_udf
from starmart.llm.support.components import connected_components, union_sets
from starmart.llm.support.crowding import BLOCKING_KEYS_SCHEMA, split_hot_buckets
from starmart.llm.support.documents import document_key, document_text
from starmart.llm.support.skew import (
    salted_join,
    bloom_prefilter,
    aggregate_with_salts,
    with_group_aggregates,
)
from starmart.llm.support.words import CodePointBatch
from starmart.operators.joins import join_many_to_one
from starmart.session import checkpoint
from starmart.sources.files import ScratchFolder

TILE_SIDE = 256

_SKETCH_WORDS = 4

# A single edit removes at most two character bigrams and adds at most two.
_PAIRS_PER_EDIT = 4

SplitFunction = Callable[[CodePointBatch], tuple[np.ndarray, np.ndarray]]


def find_duplicate_lines(
    docs: DataFrame, rule: EditRule | None = None, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return one row for each line that belongs to a cluster of exact or fuzzy duplicates.

    The columns are doc_id; the zero-based ``line_no``; ``keep_id`` and ``keep_line``, which
    identify the cluster by its first line; ``links``, the number of other distinct lines this line
    matches; and ``kept``.
    """
    return _repeats(docs, rule or EditRule(), tile_side).select(
        "key.doc_id", "repeat.*"
    )


def drop_duplicate_lines(
    docs: DataFrame, rule: EditRule | None = None, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return each row's doc_id, deduplicated text, ``lines``, ``removed_lines`` and ``repeats``.

    Text is split on line feeds. Lines that match under ``rule``, directly or transitively, form a
    cluster, and only the first by ``doc_id`` and position is kept. Blank lines are always kept. A
    document whose lines are all removed is returned with empty text. Rows with the same ID and text
    are treated as one document and get the same result. ``repeats`` lists the document's rows from
    ``find_duplicate_lines``.
    """
    duplicates_by_doc = (
        _repeats(docs, rule or EditRule(), tile_side)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("repeat")).alias("repeats"))
    )
    keyed_docs = docs.select(document_key().alias("key"), document_text().alias("text"))
    joined = join_many_to_one(keyed_docs, duplicates_by_doc, "key").select(
        "key.doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("repeats", F.array()).alias("repeats"),
    )
    removed_line_nos = F.filter("repeats", lambda duplicate: ~duplicate["kept"])[
        "line_no"
    ]
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_line_nos
    )
    return joined.select(
        "doc_id",
        F.array_join(
            F.transform(kept_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
        ).alias("text"),
        F.size("lines").alias("lines"),
        F.size(removed_line_nos).alias("removed_lines"),
        "repeats",
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its position (``place``) and 128-bit SHA-256 prefix."""
    keyed_docs = docs.select(document_key().alias("key"), document_text().alias("text"))
    return (
        keyed_docs.select(
            "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .where(F.btrim("line", F.lit(" \t\r\f\v")) != "")
        .select(
            F.struct("key", "line_no").alias("place"),
            F.unhex(F.left(F.sha2("line", 256), F.lit(32))).alias("digest"),
            "line",
        )
    )


def _repeats(docs: DataFrame, rule: EditRule, tile_side: int) -> DataFrame:
    lines = _explode_lines(docs)
    blocking_keys = apply_text_udf(
        partial(_build_blocking_keys, rule=rule, split=rule.segment_keys),
        BLOCKING_KEYS_SCHEMA,
        "line",
    )
    with ScratchFolder(docs.sparkSession, "line-dedup") as scratch:
        distinct_lines = scratch.store(
            aggregate_with_salts(
                lines.withColumn("index", blocking_keys),
                ["digest"],
                "place",
                first=F.min("place"),
                copies=F.count("*"),
                index=F.first("index"),
            ).withColumn("node", F.monotonically_increasing_id())
        )
        matches = scratch.store(
            _find_fuzzy_matches(lines, distinct_lines, rule, tile_side, scratch)
        )
        edges = matches.select("node", "root").toDF("a", "b")
        components = (
            connected_components(edges, scratch)
            .join(matches.groupBy("node").agg(F.sum("links").alias("links")), "node")
            .join(distinct_lines.select("node", "first"), "node")
        )
        components = with_group_aggregates(
            scratch.store(components), ["component"], "node", keeper=F.min("first")
        )
        clusters = scratch.store(
            distinct_lines.join(components.drop("first"), "node", "left")
            .where((F.col("copies") > 1) | F.col("links").isNotNull())
            .select(
                "digest",
                "salts",
                "links",
                F.coalesce("keeper", "first").alias("keeper"),
            )
        )
        candidate_lines = bloom_prefilter(
            lines.drop("line"), clusters, "digest"
        ).distinct()
        duplicate_info = F.struct(
            "place.line_no",
            F.col("keeper.key.doc_id").alias("keep_id"),
            F.col("keeper.line_no").alias("keep_line"),
            F.zeroifnull("links").alias("links"),
            (F.col("place") == F.col("keeper")).alias("kept"),
        )
        duplicate_lines = salted_join(candidate_lines, clusters, ["digest"], "place")
        return checkpoint(
            duplicate_lines.select("place.key", duplicate_info.alias("repeat"))
        )


def _find_fuzzy_matches(
    lines: DataFrame,
    distinct_lines: DataFrame,
    rule: EditRule,
    tile_side: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return (node, root, links) rows that connect all matching lines, counting each match once."""
    members = scratch.store(_in_shared_buckets(distinct_lines, scratch))
    nodes = bloom_prefilter(distinct_lines.select("node", "digest"), members, "node")
    candidate_nodes = scratch.store(nodes.join(members, "node", "left_semi"))
    texts = bloom_prefilter(
        lines.drop("place"), candidate_nodes, "digest"
    ).dropDuplicates(["digest"])
    load = tiles.estimate_load(F.octet_length("line"), tile_side).alias("own_load")
    texts = scratch.store(
        texts.join(candidate_nodes, "digest").select("node", "line", load)
    )

    def with_piece_keys(hot_members: DataFrame) -> DataFrame:
        piece_keys = apply_text_udf(
            partial(_build_blocking_keys, rule=rule, split=rule.piece_keys),
            BLOCKING_KEYS_SCHEMA,
            "line",
        )
        return hot_members.join(texts.select("node", "line"), "node").withColumn(
            "offer", piece_keys
        )

    members = tiles.with_bucket_loads(members.join(texts.drop("line"), "node"))
    members = split_hot_buckets(members, with_piece_keys, tile_side, scratch)
    members = _with_bucket_memberships(members).join(texts.drop("own_load"), "node")
    return tiles.compare_in_tiles(
        tiles.replicate_to_tiles(members, tile_side),
        partial(_verify_candidate_pairs, rule=rule),
        "node long, root long, links long",
    )


def _in_shared_buckets(distinct_lines: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return the members of buckets with multiple lines, at least one indexed (``active``)."""
    entries = distinct_lines.select(
        "node", "index.choices", F.posexplode("index.tokens").alias("number", "bucket")
    ).select("bucket", "node", (F.col("number") < F.col("choices")).alias("active"))
    bucket_stats = aggregate_with_salts(
        entries, ["bucket"], "node", lines=F.count("*"), indexed=F.bool_or("active")
    )
    shared_buckets = scratch.store(
        bucket_stats.where("lines > 1 AND indexed").select("bucket", "salts")
    )
    return salted_join(
        bloom_prefilter(entries, shared_buckets, "bucket"),
        shared_buckets,
        ["bucket"],
        "node",
    )


def _with_bucket_memberships(members: DataFrame) -> DataFrame:
    """Add each line's buckets (``held_in``) and earlier index buckets (``indexed_earlier``)."""
    line_window = Window.partitionBy("node")
    preceding_window = line_window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    index_bucket = F.when(F.col("active"), F.col("bucket"))
    return members.withColumns(
        {
            "held_in": F.collect_list("bucket").over(line_window),
            "indexed_earlier": F.collect_list(index_bucket).over(preceding_window),
        }
    )


def _build_blocking_keys(
    lines: pa.Array, rule: EditRule, split: SplitFunction
) -> pa.Array:
    """Return each line's distinct keys, index keys first, and the number of index keys required."""
    code_points = CodePointBatch.of(lines)
    index_keys, probe_keys = split(code_points)
    probe_keys = np.sort(probe_keys, axis=1)
    probe_keys[:, 1:][probe_keys[:, 1:] == probe_keys[:, :-1]] = 0
    for key in index_keys.T:
        probe_keys[probe_keys == key[:, None]] = 0
    keys = np.hstack([index_keys, probe_keys])
    return to_struct_array(
        tokens=to_list_array(keys[keys != 0], np.nonzero(keys)[0], len(lines)),
        choices=np.count_nonzero(index_keys, axis=1).astype(np.int32),
        needed=rule.allowed(code_points.lengths).astype(np.int32) + 1,
    )


def _verify_candidate_pairs(
    rows: pa.RecordBatch, pairs: tiles.PairBatches, rule: EditRule
) -> Iterator[pa.RecordBatch]:
    """Verify indexed lines by edit distance against probing lines of equal or greater length."""
    lines = CodePointBatch.of(rows["line"])
    nodes = rows["node"].to_numpy()
    sketches = _build_bigram_sketches(lines)
    allowed_edits = rule.allowed(lines.lengths)
    roots = np.arange(len(rows))
    match_counts = np.zeros(len(rows), np.int64)
    for left, right in pairs:
        length_diff = lines.lengths[right] - lines.lengths[left]
        is_ordered = (length_diff > 0) | (
            (length_diff == 0) & (nodes[left] < nodes[right])
        )
        left, right = _filter_pairs(
            is_ordered & (length_diff <= allowed_edits[left]), left, right
        )

        hamming_distances = np.bitwise_count(sketches[left] ^ sketches[right]).sum(
            axis=1
        )
        left, right = _filter_pairs(
            hamming_distances <= _PAIRS_PER_EDIT * allowed_edits[left], left, right
        )
        left, right = _filter_pairs(
            _is_first_shared_bucket(rows, left, right), left, right
        )

        edit_distances = banded_edit_distances(lines, left, right, rule.max_edits)
        left, right = _filter_pairs(edit_distances <= allowed_edits[left], left, right)
        union_sets(roots, left, right)
        match_counts += np.bincount(np.concatenate([left, right]), minlength=len(rows))
    yield pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": match_counts}
    ).filter(match_counts > 0)


def _is_first_shared_bucket(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs not generated by an earlier bucket, so each is verified and counted only once."""
    buckets = rows["held_in"]
    earlier_buckets = rows["indexed_earlier"].take(left)
    membership_hashes = mix(buckets.value_parent_indices().to_numpy()) ^ mix(
        buckets.flatten().to_numpy()
    )
    pair_ids, _ = enumerate_runs(earlier_buckets.value_lengths().to_numpy())
    matched, _ = find_sorted(
        np.sort(membership_hashes),
        mix(right[pair_ids]) ^ mix(earlier_buckets.flatten().to_numpy()),
    )
    return np.bincount(pair_ids[matched], minlength=len(left)) == 0


def _filter_pairs(
    mask: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return left[mask], right[mask]


def _build_bigram_sketches(lines: CodePointBatch) -> np.ndarray:
    """Build a parity sketch of each line's character bigrams, including its two padding spaces."""
    bigram_hashes = (
        (lines.points[:-1] * GOLDEN_RATIO_64 + lines.points[1:]) * GOLDEN_RATIO_64
    ) >> 40
    line_ids = np.repeat(np.arange(len(lines.lengths)), lines.lengths + 1)
    widths = np.full(len(lines.lengths), _SKETCH_WORDS)
    return build_parity_sketches(bigram_hashes, line_ids, widths).reshape(
        -1, _SKETCH_WORDS
    )
