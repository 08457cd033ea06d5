"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes the session, the previous stage's output and the corpus directory. All stages but
the last preserve the input schema. See each stage's operator for how it handles nulls, empty text,
duplicate rows and empty tables.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.exact_dedup import drop_exact_duplicates
from starmart.llm.jobs import (
    SCORE_THRESHOLD,
    quality_model,
    read_table,
    rotating_weights,
)
from starmart.llm.mixing import mix_sources
from starmart.llm.near_dedup import drop_near_duplicates
from starmart.llm.quality import drop_low_quality
from starmart.session import build_session, new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled corpus data."""
    return drop_low_quality(docs, quality_model(spark, sf_dir), SCORE_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the largest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the corpus's benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into the text chunks that are packed into the training mix's blocks."""
    return mix_sources(docs, rotating_weights).texts()


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's output is written to its own directory under ``target`` and read back by the next
    stage. ``target`` defaults to a new scratch directory in shared storage.
    """
    target = target or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("target", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.target)
