"""Detect benchmark contamination in training documents using spaced seeds, without UDFs.

A seed is the hash of the words selected by a fixed mask; words at its gap positions may differ.
Document seeds are joined to benchmark seeds, and each match is verified by comparing the
surrounding words. The masks are lossless (Kucherov, Noe and Roytberg, 2005): for any placement of
the allowed substitutions in a window, some mask avoids them all, so there are no false negatives.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.support.documents import (
    filter_by_decisions,
    document_key,
    document_text,
)
from starmart.llm.support.skew import salted_join, bloom_prefilter, aggregate_with_salts
from starmart.operators.joins import join_many_to_one
from starmart.session import checkpoint, checkpoint_and_measure

# Benchmark seeds are broadcast up to this size; above it, a salted shuffle join is used.
MAX_BROADCAST_BYTES = 32 << 20

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_BYTES_PER_ELEMENT = 16


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Words are lowercased runs of letters, marks and digits. An item with too few words to meet that
    threshold must match exactly and in full. An item shorter than every mask is too short to
    indicate contamination and never matches. A mask hashes words at ``#`` and skips those at ``-``.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#-#####", "###---##-#")

    def __post_init__(self) -> None:
        if self.window + self.reach > 62:
            raise ValueError("The window is too long to be compared in one bigint")
        mask_placements = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(mismatches) for positions in mask_placements
            ):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}"
                )

    @property
    def reach(self) -> int:
        """The maximum offset of a seed, in words, from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return one row per document passage that overlaps an item in ``benchmark_df`` (item_id, text).

    The columns are doc_id, item_id, the passage's zero-based ``first_word`` and ``last_word``, and
    the ``equal_words`` count of its best-matching window. Duplicate rows are reported once.
    """
    passages_df = _find_overlapping_passages(
        docs_df, benchmark_df, rule or OverlapRule()
    )
    return passages_df.select(
        "key.doc_id", "item_id", "first_word", "last_word", "equal_words"
    )


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return each row's doc_id, ``contaminated`` flag and ``overlaps`` sorted by position.

    Null and empty texts never match, on either side. Items with a null ID are still matched.
    """
    passage = F.struct("first_word", "last_word", "item_id", "equal_words")
    overlaps_df = (
        _find_overlapping_passages(docs_df, benchmark_df, rule or OverlapRule())
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(passage)).alias("overlaps"))
    )
    return join_many_to_one(
        docs_df.select(document_key().alias("key")), overlaps_df, "key"
    ).select(
        "key.doc_id",
        F.col("overlaps").isNotNull().alias("contaminated"),
        F.coalesce("overlaps", F.array()).alias("overlaps"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Drop the rows of ``docs_df`` that overlap any item in ``benchmark_df``."""
    passages_df = _find_overlapping_passages(
        docs_df, benchmark_df, rule or OverlapRule()
    )
    return filter_by_decisions(
        docs_df, passages_df.select("key", F.lit(False).alias("kept"))
    )


def _find_overlapping_passages(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Verify seed matches and merge those with the same document, item and alignment offset."""
    match_flags = F.zip_with(
        "context", "item_context", lambda a, b: F.when(a == b, "1").otherwise("0")
    )
    match_bits = F.rpad(F.array_join(match_flags, ""), rule.reach + rule.window, "0")
    candidates_df = _find_seed_matches(docs_df, benchmark_df, rule).withColumn(
        "equal", F.conv(F.reverse(match_bits), 2, 10).cast("bigint")
    )
    window_bitmask = (1 << rule.window) - 1
    windows = [
        F.col("equal").bitwiseAND(window_bitmask << start)
        for start in range(rule.reach + 1)
    ]
    window = F.col("window")
    context_start = F.col("position") - rule.reach
    lowest_bit = F.bit_count(window.bitwiseAND(-window) - 1)
    highest_bit = F.length(F.bin(window)) - 1
    min_matches = F.least("item_length", F.lit(rule.window - rule.substitutions))
    return (
        candidates_df.withColumn("window", F.explode(F.array(*windows)))
        .where(F.bit_count(window) >= min_matches)
        .groupBy("key", "item_id", F.col("position") - F.col("item_position"))
        .agg(
            F.min(context_start + lowest_bit).alias("first_word"),
            F.max(context_start + highest_bit).alias("last_word"),
            F.max(F.bit_count(window)).alias("equal_words"),
        )
    )


def _find_seed_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Join document positions to benchmark item positions on their seed.

    If the benchmark is too large to broadcast, a first pass over the documents shuffles seeds
    without their contexts to find which ones occur. Contexts are then shuffled only for those
    seeds, with salting to spread hot keys across tasks.
    """
    items_df = benchmark_df.select("item_id", document_text().alias("text")).distinct()
    column_renames = {
        name: f"item_{name}" for name in ("position", "length", "context")
    }
    context_bytes = F.octet_length(F.array_join("item_context", ""))
    item_seeds_df, metrics = checkpoint_and_measure(
        _generate_seeds(items_df, "item_id", rule).withColumnsRenamed(column_renames),
        in_bytes=F.sum(
            context_bytes + _BYTES_PER_ELEMENT * (rule.reach + rule.window + 5)
        ),
    )
    keyed_df = docs_df.select(
        document_key().alias("key"), document_text().alias("text")
    )
    doc_seeds_df = _generate_seeds(keyed_df, "key", rule)
    prefiltered_df = bloom_prefilter(doc_seeds_df, item_seeds_df, "seed")
    if (metrics["in_bytes"] or 0) <= MAX_BROADCAST_BYTES:
        return prefiltered_df.join(F.broadcast(item_seeds_df), "seed")
    salt_source = F.struct("key", "position")
    matched_df = checkpoint(
        aggregate_with_salts(prefiltered_df, ["seed"], salt_source).join(
            item_seeds_df, "seed"
        )
    )
    return salted_join(
        bloom_prefilter(doc_seeds_df, matched_df, "seed"),
        matched_df,
        ["seed"],
        salt_source,
    )


def _generate_seeds(texts_df: DataFrame, id_col: str, rule: OverlapRule) -> DataFrame:
    """Generate a ``seed`` for every mask and ``position``, with the surrounding ``context`` words.

    Whole-stage codegen defers slicing the context, so it only runs for rows that pass the next join.
    """
    left_padding = F.array_repeat(F.lit(None).cast("string"), rule.reach)
    words = F.concat(
        left_padding, F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    position = F.col("position")
    word_count = F.size("words") - rule.reach
    last_position = word_count - F.get(
        F.lit([len(mask) for mask in rule.masks]), "mask"
    )

    def hash_masked_words(mask: str) -> Column:
        word_hashes = [
            F.get("hashes", position + (rule.reach + offset))
            for offset in _get_mask_offsets(mask)
        ]
        return F.xxhash64("mask", *word_hashes)

    seed = reduce(
        lambda acc, entry: F.when(
            F.col("mask") == entry[0], hash_masked_words(entry[1])
        ).otherwise(acc),
        enumerate(rule.masks[1:], start=1),
        hash_masked_words(rule.masks[0]),
    )
    return (
        texts_df.select(id_col, words.alias("words"))
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("mask", F.explode(F.lit(list(range(len(rule.masks))))))
        .withColumn(
            "position",
            F.explode(F.when(last_position >= 0, F.sequence(F.lit(0), last_position))),
        )
        .select(
            id_col,
            "position",
            seed.alias("seed"),
            word_count.alias("length"),
            F.slice("words", position + 1, rule.reach + rule.window).alias("context"),
        )
    )


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, symbol in enumerate(mask) if symbol == "#"]
