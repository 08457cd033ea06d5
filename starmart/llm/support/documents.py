"""Document join keys, and filtering of documents by keep/drop decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_many_to_one
from starmart.operators.ordering import top_n_rows_per_group
from starmart.session import checkpoint_and_measure

# Maximum number of document keys to broadcast, at about 100 bytes each. More use a shuffle join.
MAX_BROADCAST_KEYS = 500_000


def document_text() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a document's join key. It is never null, and only duplicate rows share one."""
    return F.struct("doc_id", F.xxhash64(document_text()).alias("text_hash"))


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, with all columns, that ``decisions`` (key, kept) does not drop.

    If duplicate rows share a key that is marked both kept and dropped, exactly one is retained.
    """
    dropped_keys, metrics = checkpoint_and_measure(
        decisions.groupBy("key")
        .agg(F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays"))
        .where(~F.col("all_stay")),
        keys=F.count("*"),
        repeated=F.count_if("one_stays"),
    )
    if metrics["keys"] <= MAX_BROADCAST_KEYS:
        dropped_keys = F.broadcast(dropped_keys)
    keyed_docs = docs.select(
        F.struct("*").alias("document"), document_key().alias("key")
    )
    retained_docs = join_many_to_one(keyed_docs, dropped_keys, "key", "left_anti")
    if metrics["repeated"]:
        duplicates = join_many_to_one(
            keyed_docs, dropped_keys.where("one_stays"), "key", "left_semi"
        )
        deduplicated = top_n_rows_per_group(
            duplicates, ["key"], [F.col("document").cast("string")], 1
        )
        retained_docs = retained_docs.unionByName(deduplicated.drop("position"))
    return retained_docs.select("document.*")
