"""Jobs that run each corpus operator with its production settings on a folder of Parquet tables.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import flag_contamination
from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.licenses import LicenseModel, scan_licenses
from starmart.llm.line_dedup import drop_duplicate_lines
from starmart.llm.mixing import mix_sources
from starmart.llm.near_dedup import find_near_duplicates
from starmart.llm.quality import QualityModel, score_quality
from starmart.llm.toxicity import ToxicityModel, score_toxicity
from starmart.llm.url_filter import ALLOW, BLOCK, RuleIndex, apply_url_rules
from starmart.session import create_literal_df

# Classifiers predict label 1 for scores at or above this threshold.
SCORE_THRESHOLD = 0.3

# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


@dataclass(frozen=True)
class Holdout:
    """A holdout split whose labels are excluded from training and reserved for evaluation."""

    folds: int
    fold: int

    def covers(self) -> Column:
        """Return whether a row is held out, by CRC-32 of ``doc_id``. Null IDs never are."""
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return (checksum % self.folds).eqNullSafe(self.fold)

    def report(self, scored: DataFrame) -> DataFrame:
        """Add the ``held_out`` and ``predicted`` columns to the scored documents."""
        return scored.select(
            "doc_id",
            self.covers().alias("held_out"),
            "score",
            (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted"),
            *scored.drop("doc_id", "score").columns,
        )


QUALITY_HOLDOUT = Holdout(folds=5, fold=0)
TOXICITY_HOLDOUT = Holdout(folds=4, fold=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the folder's labels, excluding the holdout split."""
    train_labels = read_table(spark, folder, "labels").where(~QUALITY_HOLDOUT.covers())
    return QualityModel.fit(read_table(spark, folder, "documents"), train_labels)


def rotating_weights(source: Column, number: Column) -> Column:
    """Assign the weights 1, 2, 3 round-robin by source number, ignoring the source name."""
    return 1 + number % 3


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the retained document with identical text."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).drop("chunks")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the probability that each document is high quality."""
    docs = read_table(spark, folder, "documents")
    return QUALITY_HOLDOUT.report(score_quality(docs, quality_model(spark, folder)))


def url_verdicts(
    spark: SparkSession, folder: str, rules: Sequence[tuple[str, str, str]] = URL_RULES
) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    index = RuleIndex.build(
        create_literal_df(spark, rules, "host string, path string, verdict string")
    )
    return apply_url_rules(read_table(spark, folder, "pages"), index)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the probability that each document is toxic, with supporting labelled examples."""
    docs = read_table(spark, folder, "documents")
    train_labels = read_table(spark, folder, "labels").where(~TOXICITY_HOLDOUT.covers())
    return TOXICITY_HOLDOUT.report(
        score_toxicity(docs, ToxicityModel.fit(docs, train_labels))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report where it occurs."""
    docs = read_table(spark, folder, "documents")
    return flag_contamination(docs, read_table(spark, folder, "benchmark"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the license notices in each document."""
    docs = read_table(spark, folder, "documents")
    return scan_licenses(docs, LicenseModel.fit(docs))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within three edits."""
    return drop_duplicate_lines(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is retained."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix."""
    return mix_sources(read_table(spark, folder, "documents"), rotating_weights).usage()
