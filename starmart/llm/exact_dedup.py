"""Exact deduplication using content-defined chunking and chunk manifests.

Texts are split at content-defined boundaries. Each distinct chunk gets an identifier that is
verified against its bytes, and a document's manifest is the ordered list of its identifiers. Two
texts are equal if and only if their manifests are. Chunks are shuffled once, after map-side
deduplication; whole documents are never shuffled.
"""

from bisect import bisect_left
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.support.arrays import mix
from starmart.llm.support.batches import apply_text_udf
from starmart.llm.support.documents import (
    filter_by_decisions,
    document_key,
    document_text,
)
from starmart.llm.support.skew import look_up, bloom_prefilter, with_group_aggregates
from starmart.operators.joins import join_many_to_one
from starmart.session import checkpoint
from starmart.sources.files import ScratchFolder

CHUNK_BYTES = 2048

# Window size of the Gear rolling hash, and its lookup table of one random number per byte value.
_GEAR_WINDOW_BYTES = 32
_GEAR_TABLE = mix(np.arange(256)).astype(np.uint32)

DigestFunction = Callable[[Column], Column]


def find_exact_duplicates(
    docs_df: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    digest_fn: DigestFunction = F.xxhash64,
) -> DataFrame:
    """Return each row's doc_id, keep_id, group_size, kept, text_sha256 and chunk count.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps exactly
    one row, the one with the largest ``doc_id``, even if that row is repeated. The groups depend on
    neither ``chunk_bytes`` (the mean chunk size) nor ``digest_fn``, whose collisions are resolved.
    """
    decisions_df = _compute_dedup_decisions(docs_df, chunk_bytes, digest_fn)
    return decisions_df.select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256", "chunks"
    )


def drop_exact_duplicates(
    docs_df: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the rows of ``docs_df`` that ``find_exact_duplicates`` marks as kept."""
    return filter_by_decisions(
        docs_df, _compute_dedup_decisions(docs_df, chunk_bytes, F.xxhash64)
    )


def split_into_chunks(text: Column, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """Split a text's UTF-8 bytes into chunks of 0.25x to 4x ``chunk_bytes``; the last may be shorter."""
    if chunk_bytes < 4 * _GEAR_WINDOW_BYTES:
        raise ValueError(f"chunk_bytes must be at least {4 * _GEAR_WINDOW_BYTES}")
    return apply_text_udf(
        partial(_chunk_texts, mean=chunk_bytes), "array<binary>", text
    )


def _compute_dedup_decisions(
    docs_df: DataFrame, chunk_bytes: int, digest_fn: DigestFunction
) -> DataFrame:
    chunked_df = docs_df.select(
        document_key().alias("key"),
        F.sha2(document_text(), 256).alias("text_sha256"),
        split_into_chunks(document_text(), chunk_bytes).alias("chunks"),
    )
    with ScratchFolder(docs_df.sparkSession, "exact-dedup") as scratch:
        manifests_df = _build_chunk_manifests(
            chunked_df, digest_fn, scratch
        ).withColumn("row", F.monotonically_increasing_id())
        grouped_df = with_group_aggregates(
            scratch.store(manifests_df),
            ["recipe"],
            "row",
            keeper=F.max(F.struct("key.doc_id", "row")),
            group_size=F.count("*"),
        )
        return checkpoint(
            grouped_df.select(
                "key",
                F.col("keeper.doc_id").alias("keep_id"),
                "group_size",
                (F.col("row") == F.col("keeper.row")).alias("kept"),
                "text_sha256",
                F.size("recipe.digests").alias("chunks"),
            )
        )


def _build_chunk_manifests(
    chunked_df: DataFrame, digest_fn: DigestFunction, scratch: ScratchFolder
) -> DataFrame:
    """Build each document's manifest (``recipe``): chunk digests, plus variant numbers for collisions."""
    chunks_df = chunked_df.select(
        "key", F.posexplode("chunks").alias("position", "chunk")
    )
    chunks_df = chunks_df.withColumn("digest", digest_fn(F.col("chunk")))
    distinct_chunks_df = chunks_df.select("digest", "chunk").distinct()
    collisions_df = scratch.store(
        distinct_chunks_df.groupBy("digest").count().where(F.col("count") > 1)
    )

    digests = F.transform("chunks", lambda chunk: digest_fn(chunk))
    digests_df = chunked_df.select("key", "text_sha256", digests.alias("digests"))
    if collisions_df.isEmpty():
        return digests_df.select(
            "key", "text_sha256", F.struct("digests").alias("recipe")
        )
    colliding_chunks_df = bloom_prefilter(chunks_df, collisions_df, "digest").join(
        collisions_df, "digest", "left_semi"
    )
    resolved_df = join_many_to_one(
        digests_df,
        _resolve_digest_collisions(scratch.store(colliding_chunks_df)),
        "key",
    )
    return resolved_df.select(
        "key", "text_sha256", F.struct("digests", "variants").alias("recipe")
    )


def _resolve_digest_collisions(colliding_chunks_df: DataFrame) -> DataFrame:
    """Assign variant numbers to distinct chunks that share a digest, and collect them per document."""
    variant = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variants_df = (
        colliding_chunks_df.select("digest", "chunk")
        .distinct()
        .withColumn("variant", variant)
    )
    resolved_df = look_up(
        colliding_chunks_df,
        variants_df,
        ["digest", "chunk"],
        F.struct("key", "position"),
    )
    sorted_variants = F.sort_array(F.collect_set(F.struct("position", "variant")))
    return resolved_df.groupBy("key").agg(sorted_variants.alias("variants"))


def _chunk_texts(texts: pa.Array, mean: int) -> pa.Array:
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    content, min_size = b"".join(encoded), mean // 4
    boundaries = [
        *_find_chunk_boundaries(
            np.frombuffer(content, np.uint8), mean - min_size
        ).tolist(),
        len(content),
    ]
    chunk_offsets, list_offsets = [0], [0]
    for start, end in pairwise(np.cumsum([0, *map(len, encoded)]).tolist()):
        while start < end:
            boundary = boundaries[bisect_left(boundaries, min(start + min_size, end))]
            start = min(boundary, start + 4 * mean, end)
            chunk_offsets.append(start)
        list_offsets.append(len(chunk_offsets) - 1)
    buffers = [
        None,
        pa.py_buffer(np.array(chunk_offsets, np.int32)),
        pa.py_buffer(content),
    ]
    chunks = pa.Array.from_buffers(pa.binary(), len(chunk_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(list_offsets, chunks)


def _find_chunk_boundaries(content: np.ndarray, mean_spacing: int) -> np.ndarray:
    """Return offsets where the Gear hash is below a threshold, about one per ``mean_spacing`` bytes.

    The minimum chunk size is at least the hash window, so a selected boundary never depends on the
    previous text in the batch.
    """
    rolling_hash = _GEAR_TABLE.take(content)
    window_bytes = 1
    while window_bytes < _GEAR_WINDOW_BYTES:
        rolling_hash[window_bytes:] += rolling_hash[:-window_bytes] << window_bytes
        window_bytes *= 2
    return np.flatnonzero(rolling_hash < (1 << 32) // mean_spacing) + 1
