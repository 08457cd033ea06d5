"""Bounded, deterministic document sampling for model training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint, checkpoint_and_measure, create_literal_df


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of documents and total text bytes in a training sample."""

    rows: int
    text_bytes: int


def sample_documents(
    docs: DataFrame, eligible: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Return a random sample of ``eligible`` (one row per ``doc_id``), joined to its ``text``.

    Ids are sampled by hash, so the result does not depend on partitioning or row order. Texts are
    never truncated: one that would exceed the byte limit is skipped. If an id has several texts,
    the lexicographically smallest is used. Rows with a null id are excluded.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    candidates, metrics = checkpoint_and_measure(
        eligible.join(docs.select("doc_id").distinct(), "doc_id"), rows=F.count("*")
    )
    # Downsample first, so thousands of tasks do not each send a full sample to the final sort.
    downsampled = candidates.where(
        sample_key < (2 * limit.rows + 100) / max(metrics["rows"], 1)
    )
    sampled = downsampled.orderBy(sample_key, "doc_id").limit(limit.rows)
    texts = checkpoint(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .groupBy(*sampled.columns)
        .agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
    )
    remaining_bytes = limit.text_bytes
    selected_ids = []
    for _, doc_id, size in sorted(
        texts.select(sample_key, "doc_id", F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_ids.append([doc_id])
    selected_df = create_literal_df(
        docs.sparkSession, selected_ids, texts.select("doc_id").schema
    )
    return texts.join(F.broadcast(selected_df), "doc_id", "left_semi")


def sample_labelled(
    docs: DataFrame, labels: DataFrame, column: str, limit: SampleLimit
) -> DataFrame:
    """Return a sample (doc_id, label, text) of documents labelled 0 or 1 in ``labels[column]``.

    Other label values are ignored, and ids with conflicting labels are excluded.
    """
    label_ranges = (
        labels.select("doc_id", F.col(column).cast("int").alias("mark"))
        .where(F.col("mark").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("mark").alias("label"), F.max("mark").alias("highest"))
    )
    consistent_labels = label_ranges.where(F.col("label") == F.col("highest")).drop(
        "highest"
    )
    return sample_documents(docs, consistent_labels, limit)
