"""Weighted source mixing using a low-discrepancy schedule.

Each source is shuffled once per epoch and split into blocks with a fixed word count. Slots in the
mix are assigned to sources by mapping the van der Corput sequence through the sources' cumulative
block counts. A source's n-th slot receives its n-th block. Every source therefore meets its target
word count exactly, and any contiguous range of the mix is within a few blocks of the target shares.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.support.batches import map_batches
from starmart.llm.support.documents import document_key, document_text
from starmart.llm.support.skew import look_up
from starmart.operators.joins import join_many_to_one
from starmart.operators.ordering import with_running_total, with_serial_numbers
from starmart.session import checkpoint, checkpoint_and_measure, create_literal_df

# Per-source targets are broadcast up to this size; larger tables use a salted shuffle join.
MAX_BROADCAST_BYTES = 32 << 20

_BYTES_PER_SOURCE = 100

# A source's blocks are scheduled in runs of this size to spread the work across tasks.
_RUN_BLOCKS = 1 << 16

# A word is a run of characters other than ASCII whitespace.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_PATTERN = rf"(?:\A[\x20\x09-\x0D]*)?{_WORD_PATTERN}[\x20\x09-\x0D]*"

Weights = Mapping[str | None, float] | Callable[[Column, Column], Column]


@dataclass(frozen=True)
class MixPlan:
    """An assignment of document word ranges to the blocks of a mix."""

    _docs: DataFrame
    _sized: DataFrame
    _pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's doc_id, size, source_size, target, words ``taken`` and first_block."""
        usage_by_row = self._pieces.groupBy("row").agg(
            F.sum("words").alias("taken"), F.min("block").alias("first_block")
        )
        return self._sized.join(usage_by_row, "row", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "first_block",
        )

    def texts(self) -> DataFrame:
        """Return the mixed text. Sort by ``block`` and ``offset`` to read it in order.

        Each row is the slice of a document that falls in one block: doc_id, source, epoch, its
        word offset in the document (``first_word``), its word count (``words``) and its ``text``.
        """
        piece = F.struct("block", "offset", "source", "epoch", "first_word", "words")
        pieces_by_row = self._pieces.groupBy("row", "key").agg(
            F.collect_list(piece).alias("pieces")
        )
        keyed_docs = self._docs.select(
            document_key().alias("key"), document_text().alias("text")
        )
        if not self._sized.groupBy("key").count().where(F.col("count") > 1).isEmpty():
            keyed_docs = keyed_docs.dropDuplicates(["key"])
        tokens = F.regexp_extract_all("text", F.lit(_WORD_AND_SPACE_PATTERN), 0).alias(
            "spelled"
        )
        piece_tokens = F.slice(
            "spelled", F.col("first_word").cast("int") + 1, F.col("words").cast("int")
        )
        return (
            join_many_to_one(pieces_by_row, keyed_docs, "key", "inner")
            .select("key", "pieces", tokens)
            .select("key.doc_id", F.inline("pieces"), "spelled")
            .withColumn("text", F.array_join(piece_tokens, ""))
            .drop("spelled")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count of ``docs`` (doc_id, text, source).

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a
    function of two columns: the source and its zero-based index in code point order. Null is
    treated as a separate source and sorts last. The number of sources is unbounded. No word is
    sampled more than ``max_epochs`` times; a source's shortfall is redistributed among the others
    by weight. Texts with no words are never sampled, and duplicate rows count as separate
    documents. The result is deterministic for the same rows and ``seed``, regardless of partitioning.
    """
    doc_sizes = checkpoint(
        docs.select(
            document_key().alias("key"),
            F.col("source").cast("string"),
            F.regexp_count(document_text(), F.lit(_WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    sources, metrics = checkpoint_and_measure(
        _compute_source_weights(doc_sizes, weights),
        words=F.zeroifnull(F.sum("source_size")),
        in_bytes=F.zeroifnull(F.sum(F.octet_length("source")))
        + _BYTES_PER_SOURCE * F.count("*"),
    )
    capped_sources = sources.withColumn("cap", max_epochs * F.col("source_size"))
    sources = allocate_capped_shares(capped_sources, share * metrics["words"]).select(
        "source",
        "number",
        "source_size",
        "target",
        F.rint("target").cast("bigint").alias("quota"),
    )
    doc_sizes = _join_source_columns(
        doc_sizes, sources, metrics["in_bytes"] <= MAX_BROADCAST_BYTES
    )
    slots = schedule_blocks(
        sources.withColumn("blocks", F.ceil(F.col("quota") / block_words))
    )
    return MixPlan(
        docs,
        doc_sizes,
        _pieces(doc_sizes, block_words, seed).join(slots, ["number", "rank"]),
    )


def allocate_capped_shares(sources: DataFrame, total: float) -> DataFrame:
    """Allocate ``total`` in proportion to ``weight`` as each row's ``target``, up to its ``cap``.

    Any excess over a cap is redistributed until none remains, with one aggregation per iteration.
    """
    weight = F.col("weight")
    cap = F.col("cap")
    per_unit_weight = 0.0
    while True:
        is_capped = cap <= weight * per_unit_weight
        capped_total, uncapped_weight, invalid_count = sources.agg(
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
            F.count_if((weight < 0) | (weight >= np.inf)),
        ).first()
        if invalid_count:
            raise ValueError("Weights must be finite and must not be negative")
        if (
            not uncapped_weight
            or (total - capped_total) / uncapped_weight <= per_unit_weight
        ):
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * per_unit_weight)
            )
        per_unit_weight = (total - capped_total) / uncapped_weight


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Return each ``block`` of the mix with its source ``number`` and ``rank`` within that source.

    Each row of ``sources`` (number, blocks) is assigned a contiguous range of points, one per block.
    """
    nonempty_sources = sources.select("number", "blocks").where(F.col("blocks") > 0)
    intervals = with_running_total(nonempty_sources, ["number"], "blocks").select(
        "number",
        (F.col("running_total") - F.col("blocks")).alias("low"),
        F.col("running_total").alias("high"),
        "grand_total",
    )
    run_starts = F.sequence("low", F.col("high") - 1, F.lit(_RUN_BLOCKS))
    points = F.sequence("run", F.least(F.col("run") + _RUN_BLOCKS, "high") - 1)
    source_points = (
        intervals.withColumn("run", F.explode(run_starts))
        .repartition(_get_shuffle_partitions(sources), "run")
        .select(*intervals.columns, F.explode(points).alias("point"))
    )
    return map_batches(source_points, _rank_slots, "block long, number long, rank long")


def _compute_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per source with its ``source_size``, ``number`` and ``weight``."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_serial_numbers(
        source_sizes, [F.asc_nulls_last("source")], "number", after=-1
    )
    if callable(weights):
        sources = sources.withColumn(
            "weight", weights(F.col("source"), F.col("number"))
        )
    else:
        weights_df = create_literal_df(
            doc_sizes.sparkSession, weights.items(), "name string, weight double"
        )
        sources = sources.join(weights_df, F.equal_null("source", "name"), "left").drop(
            "name"
        )
    return sources.withColumn("weight", F.zeroifnull(F.col("weight").cast("double")))


def _join_source_columns(
    doc_sizes: DataFrame, sources: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Join each document to its source's columns. The struct join key makes the join null-safe."""
    rows = doc_sizes.withColumn("origin", F.struct("source"))
    lookup = sources.withColumn("origin", F.struct("source")).drop("source")
    if use_broadcast:
        return rows.join(F.broadcast(lookup), "origin")
    return look_up(rows, lookup, ["origin"], "row")


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _pieces(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's shuffled word stream into blocks, up to the source's quota."""
    start = F.col("start")
    end = F.least(F.col("start") + F.col("size"), "quota")
    ranks = F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))
    block_start = F.col("rank") * block_words
    piece_start = F.greatest(start, block_start)
    return (
        _build_shuffled_streams(doc_sizes, seed)
        .where(start < F.col("quota"))
        .withColumn("rank", F.explode(ranks))
        .withColumns(
            {
                "offset": piece_start - block_start,
                "first_word": piece_start - start,
                "words": F.least(end, block_start + block_words) - piece_start,
            }
        )
    )


def _build_shuffled_streams(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return each document once per ``epoch`` with its ``start`` offset in the source's stream.

    The random sort key is split into ranges whose prefix sums are computed independently, so no
    task sorts an entire source. Only the per-range totals are combined.
    """
    num_partitions = _get_shuffle_partitions(doc_sizes)
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("quota") / F.col("source_size")).cast("int") - 1
    )
    doc_epochs = (
        doc_sizes.where((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("lot", F.xxhash64("key", "epoch", F.lit(seed)))
        .withColumn("range", F.shiftright("lot", 63 - num_partitions.bit_length()))
    )
    range_keys = ["number", "epoch", "range"]
    preceding_frame = Window.unboundedPreceding, -1
    epoch_window = (
        Window.partitionBy("number", "epoch")
        .orderBy("range")
        .rowsBetween(*preceding_frame)
    )
    range_window = (
        Window.partitionBy(*range_keys)
        .orderBy("lot", "key", "row")
        .rowsBetween(*preceding_frame)
    )
    range_offsets = (
        doc_epochs.groupBy(*range_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *range_keys,
            F.zeroifnull(F.sum("size").over(epoch_window)).alias("range_start"),
        )
    )
    offset_in_epoch = F.col("range_start") + F.zeroifnull(
        F.sum("size").over(range_window)
    )
    start = F.col("epoch") * F.col("source_size") + offset_in_epoch
    return doc_epochs.join(range_offsets, range_keys).withColumn("start", start)


def _rank_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank each point's slot both in the overall mix and within the point's source.

    A slot index and its point are bit reversals of each other. Slots whose points fall beyond the
    last source are unused and excluded from the ranks.
    """
    for batch in filter(len, batches):
        points = batch["point"].to_numpy()
        total = batch["grand_total"][0].as_py()
        slots = np.zeros_like(points)
        bits = (total - 1).bit_length()
        for bit in range(bits):
            slots |= (points >> bit & 1) << (bits - 1 - bit)
        count_below = partial(_count_earlier_points_below, slots, points, bits)
        yield pa.record_batch(
            {
                "block": count_below(total),
                "number": batch["number"],
                "rank": count_below(batch["high"].to_numpy())
                - count_below(batch["low"].to_numpy()),
            }
        )


def _count_earlier_points_below(
    slots: np.ndarray, points: np.ndarray, bits: int, limits: np.ndarray
) -> np.ndarray:
    """For each slot, count earlier slots whose point is below the limit, to rank without sorting.

    Each set bit of a slot index corresponds to a run of earlier slots with evenly spaced points.
    """
    counts = np.zeros_like(slots)
    for bit in range(bits):
        spacing = 1 << (bits - bit)
        min_points = points % (spacing // 2)
        counts += (slots >> bit & 1) * ((limits - min_points + spacing - 1) // spacing)
    return counts
