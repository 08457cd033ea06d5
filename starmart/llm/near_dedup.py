"""Near-duplicate detection by the weighted Jaccard similarity of word shingles.

Distinct texts are bucketed by LSH banding of their BagMinHash signatures. Two texts in the same
bucket get an edge if their exact weighted Jaccard similarity meets the threshold, and each
connected component is a duplicate group. Every such pair ends up in the same group, although few
pairs are ever compared:

1. Each text proposes its most similar candidate and a random one. Once these are verified, few
   edges between different components can remain (Holm, King, Thorup, Zamir and Zwick, 2019).
2. In buckets that still span several components, all cross-component pairs are prefiltered, in
   tiles. Texts that only share boilerplate are first re-bucketed by their rarest shingles.

The prefilter uses small parity sketches and only rejects pairs that cannot meet the threshold.
Full texts are joined in only for the pairs that pass it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.bag_minhash import ShingleBags, weighted_jaccard
from starmart.llm.support import tiles
from starmart.llm.support.arrays import (
    to_list_array,
    to_struct_array,
    enumerate_runs,
    mix,
    build_parity_sketches,
    slice_by_cost,
)
from starmart.llm.support.batches import apply_text_udf
from starmart.llm.support.components import connected_components
from starmart.llm.support.crowding import HOT_BUCKET_ROWS, split_hot_buckets
from starmart.llm.support.documents import (
    filter_by_decisions,
    document_key,
    document_text,
)
from starmart.llm.support.skew import (
    salted_join,
    bloom_prefilter,
    aggregate_with_salts,
    with_group_aggregates,
)
from starmart.operators.joins import join_many_to_one
from starmart.session import checkpoint
from starmart.sources.files import ScratchFolder

_FINGERPRINT_SCHEMA = "shingles long, sketch array<long>, buckets array<long>"
_CANDIDATES_SCHEMA = (
    "a long, likeliest long, similarity double, random long, lot double"
)
_MAX_SKETCH_WORDS_PER_BATCH = 1 << 18

# In narrower sketches, collisions cancel so many differences that dissimilar pairs pass the filter.
_MIN_SKETCH_WORDS = 16


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity and LSH parameters for near-duplicate detection.

    With the default bands, LSH misses a pair with probability 1 in 17,000 at similarity 0.8, and
    1 in 30 billion at 0.9. ``proposal_block`` and ``tile_side`` only affect performance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    proposal_block: int = 32
    tile_side: int = 256


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings | None = None
) -> DataFrame:
    """Return ``doc_id``, ``group_id``, ``group_size`` and a ``kept`` flag for each input row.

    ``group_id`` is the group's largest ``doc_id``. Exactly one row with that id is kept, even if
    the row is duplicated. Words are lowercased runs of letters, marks and digits. A text shorter
    than a shingle counts as one shingle. A text with no words is grouped only with identical texts.
    """
    decisions = _compute_dedup_decisions(docs, settings or NearDedupSettings())
    return decisions.select("key.doc_id", "group_id", "group_size", "kept")


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings | None = None
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per group found by ``find_near_duplicates``."""
    return filter_by_decisions(
        docs, _compute_dedup_decisions(docs, settings or NearDedupSettings())
    )


def _compute_dedup_decisions(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    keyed_texts = docs.select(
        document_key().alias("key"), document_text().alias("text")
    )
    fingerprint = apply_text_udf(
        partial(_compute_fingerprints, settings=settings), _FINGERPRINT_SCHEMA, "text"
    )
    with ScratchFolder(docs.sparkSession, "near-dedup") as scratch:
        fingerprints = scratch.store(
            keyed_texts.withColumn("fingerprint", fingerprint).select(
                "key",
                F.monotonically_increasing_id().alias("node"),
                F.unhex(F.sha2("text", 256)).alias("digest"),
                "fingerprint.*",
            )
        )
        survivor = F.max(F.struct("key.doc_id", "node"))
        distinct_texts = scratch.store(
            aggregate_with_salts(
                fingerprints, ["digest"], "node", keeper=survivor, copies=F.count("*")
            ).withColumn("node", F.col("keeper.node"))
        )
        components = _NearDuplicateSearch(
            keyed_texts, fingerprints, settings, scratch
        ).components(distinct_texts.select("node"))
        groups = with_group_aggregates(
            distinct_texts.join(components, "node").select(
                "node", "component", "keeper", "copies"
            ),
            ["component"],
            "node",
            group_keeper=F.max("keeper"),
            group_size=F.sum("copies"),
        )
        digest_groups = distinct_texts.join(
            groups.drop("keeper", "copies"), "node", "left"
        ).select(
            "digest",
            "salts",
            F.coalesce("group_keeper", "keeper").alias("keeper"),
            F.coalesce("group_size", "copies").alias("group_size"),
        )
        return checkpoint(
            salted_join(fingerprints, digest_groups, ["digest"], "node").select(
                "key",
                F.col("keeper.doc_id").alias("group_id"),
                "group_size",
                (F.col("node") == F.col("keeper.node")).alias("kept"),
            )
        )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Finds near-duplicate edges among ``texts`` (key, text), given each node's fingerprint."""

    texts: DataFrame
    fingerprints: DataFrame
    settings: NearDedupSettings
    scratch: ScratchFolder

    def components(self, nodes: DataFrame) -> DataFrame:
        """Return the ``component`` of each node in ``nodes`` that has a near duplicate."""
        members = self.scratch.store(self._in_shared_buckets(nodes))
        sketches = self.fingerprints.select("node", "shingles", "sketch")
        sketches = self.scratch.store(bloom_prefilter(sketches, members, "node"))
        edges = self._verified(self._proposals(members, sketches))
        initial_components = connected_components(edges, self.scratch)
        edges = self._verified(
            self._across_components(members, sketches, initial_components)
        )
        missed_edges = self.scratch.store(edges)
        if missed_edges.isEmpty():
            return initial_components
        return connected_components(
            missed_edges.union(initial_components), self.scratch
        )

    def _in_shared_buckets(self, nodes: DataFrame) -> DataFrame:
        load = tiles.estimate_load(F.col("shingles"), self.settings.proposal_block)
        members = self.scratch.store(
            self.fingerprints.join(nodes, "node").select(
                "node", load.alias("own_load"), "buckets"
            )
        ).select("node", "own_load", F.explode("buckets").alias("bucket"))
        bucket_stats = aggregate_with_salts(
            members, ["bucket"], "node", nodes=F.count("*"), load=F.sum("own_load")
        )
        shared_buckets = self.scratch.store(
            bucket_stats.where(F.col("nodes") > 1).drop("nodes")
        )
        return salted_join(
            bloom_prefilter(members, shared_buckets, "bucket"),
            shared_buckets,
            ["bucket"],
            "node",
        )

    def _proposals(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return up to two candidate pairs per node, chosen within small blocks of its buckets."""
        block = tiles.assign_block(F.ceil(F.col("load") / self.settings.proposal_block))
        blocks = members.select("bucket", "node", block.alias("tile")).join(
            sketches, "node"
        )
        candidates = tiles.compare_in_tiles(
            blocks.withColumns({"left": F.lit(True), "right": F.lit(True)}),
            partial(_propose_candidates, threshold=self.settings.threshold),
            _CANDIDATES_SCHEMA,
        )
        candidate_ids = F.array(
            F.max_by("likeliest", "similarity"), F.max_by("random", "lot")
        )
        selected = candidates.groupBy("a").agg(candidate_ids.alias("partners"))
        return selected.select("a", F.explode("partners").alias("b"))

    def _across_components(
        self, members: DataFrame, sketches: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return all cross-component pairs that share a bucket and pass the sketch prefilter.

        Every such pair has a node outside the bucket's largest component, so only those nodes
        need to be active.
        """
        labelled = members.drop("load").join(components, "node", "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "node"))
        unresolved = salted_join(
            labelled, self._mixed_buckets(labelled), ["bucket"], "node"
        )
        unresolved = unresolved.withColumn(
            "active", ~F.equal_null("component", "largest")
        )
        tile_side = self.settings.tile_side
        unresolved = split_hot_buckets(
            unresolved.drop("largest"), self._with_offer, tile_side, self.scratch
        )
        return tiles.compare_in_tiles(
            tiles.replicate_to_tiles(unresolved.join(sketches, "node"), tile_side),
            partial(_filter_candidate_pairs, threshold=self.settings.threshold),
            "a long, b long",
        )

    def _mixed_buckets(self, members: DataFrame) -> DataFrame:
        """Return the loads and ``largest`` component of each bucket with multiple components.

        ``largest`` is null for a hot bucket with no dominant component, so all its nodes are active.
        """
        hot_threshold = HOT_BUCKET_ROWS * self.settings.tile_side
        load = F.sum("part")
        largest = F.max(F.struct("part", "component"))
        inactive = F.when(
            (largest["part"] > hot_threshold)
            | (load - largest["part"] <= hot_threshold),
            largest,
        )
        return (
            aggregate_with_salts(
                members, ["bucket", "component"], "node", part=F.sum("own_load")
            )
            .groupBy("bucket")
            .agg(
                F.bit_or("salts").alias("salts"),
                inactive["component"].alias("largest"),
                load.alias("load"),
                (load - F.zeroifnull(inactive["part"])).alias("active_load"),
            )
            .where(F.col("active_load") > 0)
        )

    def _with_offer(self, nodes: DataFrame) -> DataFrame:
        """Add ``offer``, a struct of each text's shingle hashes and its prefix-filter length.

        The prefix length is one more than the number of shingles a match can be missing. When all
        nodes are active, the shorter text of each pair finds the match. A longer match can be
        missing fewer shingles, so a shorter prefix is enough.
        """
        threshold = self.settings.threshold
        num_tokens = F.size("tokens")
        min_overlap = F.when(
            F.col("all_active"), 2 * threshold / (1 + threshold)
        ).otherwise(threshold)
        prefix_length = (
            (num_tokens - F.floor(min_overlap * num_tokens) + 1)
            .cast("int")
            .alias("needed")
        )
        tokens = apply_text_udf(
            partial(_hash_shingle_occurrences, settings=self.settings),
            "array<long>",
            "text",
        )
        texts = self._with_texts(nodes).withColumn("tokens", tokens)
        return texts.withColumn(
            "offer", F.struct("tokens", num_tokens.alias("choices"), prefix_length)
        )

    def _with_texts(self, nodes: DataFrame) -> DataFrame:
        node_keys = self.scratch.store(
            self.fingerprints.select("node", "key").join(nodes, "node")
        )
        prefiltered_texts = bloom_prefilter(
            self.texts, node_keys, "key"
        ).dropDuplicates(["key"])
        return prefiltered_texts.join(node_keys, "key")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` (a, b) whose exact similarity meets the threshold."""
        ordered_pairs = pairs.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        pairs = self.scratch.store(ordered_pairs.distinct())
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        texts = self.scratch.store(self._with_texts(nodes).select("node", "text"))
        for side in "ab":
            pairs = join_many_to_one(
                pairs, texts.toDF(side, f"text_{side}"), side, "inner"
            )
        similarity_fn = partial(
            weighted_jaccard, shingle_words=self.settings.shingle_words
        )
        similarity = apply_text_udf(similarity_fn, "double", "text_a", "text_b")
        return pairs.where(similarity >= self.settings.threshold).select("a", "b")


def _compute_fingerprints(texts: pa.Array, settings: NearDedupSettings) -> pa.Array:
    """Return each text's shingle count, parity sketch (4+ bits per shingle) and LSH buckets."""
    bags = ShingleBags.of(texts, settings.shingle_words)
    text_ids, hashes = bags.occurrences()
    shingle_counts = np.bincount(text_ids, minlength=len(texts))
    widths = np.maximum(1 << np.frexp(shingle_counts // 16)[1], _MIN_SKETCH_WORDS)
    sketches = build_parity_sketches(mix(hashes), text_ids, widths).view(np.int64)

    non_empty_ids = np.flatnonzero(shingle_counts)
    signatures = bags.signatures(settings.bands * settings.band_size)[non_empty_ids]
    buckets = mix(np.arange(settings.bands))
    for values in np.hsplit(signatures, settings.band_size):
        buckets = mix(buckets ^ values)
    buckets = buckets.reshape(-1).view(np.int64)
    return to_struct_array(
        shingles=shingle_counts,
        sketch=to_list_array(sketches, enumerate_runs(widths)[0], len(texts)),
        buckets=to_list_array(
            buckets, np.repeat(non_empty_ids, settings.bands), len(texts)
        ),
    )


def _hash_shingle_occurrences(texts: pa.Array, settings: NearDedupSettings) -> pa.Array:
    text_ids, hashes = ShingleBags.of(texts, settings.shingle_words).occurrences()
    return to_list_array(hashes.view(np.int64), text_ids, len(texts))


class _SimilaritySketches:
    """Computes upper bounds on pairwise similarity from shingle counts and parity sketches."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self._sizes = rows["shingles"].to_numpy()
        self._widths = rows["sketch"].value_lengths().to_numpy()
        self._words = rows["sketch"].flatten().to_numpy().view(np.uint64)
        self._folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def most_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on the weighted Jaccard similarity of each pair."""
        min_distance = np.abs(self._sizes[left] - self._sizes[right])
        widths = np.minimum(self._widths[left], self._widths[right])
        for width in np.unique(widths).tolist():
            row_index, sketches = self._folded_to(width)
            same_width = np.flatnonzero(widths == width)
            for chunk in slice_by_cost(widths[same_width], _MAX_SKETCH_WORDS_PER_BATCH):
                pairs = same_width[chunk]
                diff_bits = (
                    sketches[row_index[left[pairs]]] ^ sketches[row_index[right[pairs]]]
                )
                hamming_distance = np.bitwise_count(diff_bits).sum(
                    axis=1, dtype=np.int64
                )
                min_distance[pairs] = np.maximum(min_distance[pairs], hamming_distance)
        total_size = self._sizes[left] + self._sizes[right]
        return (total_size - min_distance) / (total_size + min_distance)

    def _folded_to(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """XOR-fold all sketches of at least ``width`` words, as if built at that width.

        Returns each row's index into the matrix of folded sketches, and the matrix.
        """
        if width not in self._folded:
            is_wide_enough = self._widths >= width
            segment_counts = self._widths[is_wide_enough] // width
            words = self._words[np.repeat(is_wide_enough, self._widths)].reshape(
                -1, width
            )
            matrix = np.bitwise_xor.reduceat(
                words, np.cumsum(segment_counts) - segment_counts
            )
            self._folded[width] = np.cumsum(is_wide_enough) - 1, matrix
        return self._folded[width]


def _propose_candidates(
    rows: pa.RecordBatch, pairs: tiles.PairBatches, threshold: float
) -> Iterator[pa.RecordBatch]:
    sketches = _SimilaritySketches(rows)
    nodes = rows["node"].to_numpy()
    for left, right in pairs:
        similarity = sketches.most_similar(left, right)
        is_candidate = (similarity >= threshold) & (left != right)
        a = nodes[left[is_candidate]]
        b = nodes[right[is_candidate]]
        similarity = similarity[is_candidate]
        pair_hashes = mix(mix(a) ^ b.view(np.uint64)).astype(np.float64)
        best_idx = _argmax_per_group(a, similarity)
        random_idx = _argmax_per_group(a, pair_hashes)
        yield pa.record_batch(
            {
                "a": a[best_idx],
                "likeliest": b[best_idx],
                "similarity": similarity[best_idx],
                "random": b[random_idx],
                "lot": pair_hashes[random_idx],
            }
        )


def _argmax_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    descending = np.argsort(-values, kind="stable")
    return descending[np.unique(groups[descending], return_index=True)[1]]


def _filter_candidate_pairs(
    rows: pa.RecordBatch, pairs: tiles.PairBatches, threshold: float
) -> Iterator[pa.RecordBatch]:
    sketches = _SimilaritySketches(rows)
    nodes = rows["node"].to_numpy()
    components = rows["component"].to_numpy()
    for left, right in pairs:
        is_cross_component = components[left] != components[right]
        left = left[is_cross_component]
        right = right[is_cross_component]
        is_candidate = sketches.most_similar(left, right) >= threshold
        yield pa.record_batch(
            {"a": nodes[left[is_candidate]], "b": nodes[right[is_candidate]]}
        )
