"""Change data capture (CDC) jobs that compare a table's snapshot extracts."""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions import text
from starmart.jobs.common import open_target_warehouse
from starmart.operators import changes
from starmart.operators.columns import LOADED_AT
from starmart.plans.model import PRODUCT, SNAPSHOT_TABLES
from starmart.plans.refresh import restore_change_logs
from starmart.sources.archive import EXTRACTED_AT, ExtractArchive

TRANSACTIONS_TABLE = "customertransactions"


def snapshot_diff(
    spark: SparkSession, folder: str, table: str = TRANSACTIONS_TABLE
) -> DataFrame:
    """Return the inserts, updates and deletes between a table's two most recent extracts."""
    archive = ExtractArchive(spark, folder)
    key = SNAPSHOT_TABLES[table].key
    *_, previous_run_at, _ = [None, None, *archive.run_times(table)]
    return changes.snapshot_diff(
        archive.read(table), archive.extract(table, previous_run_at), key
    )


def key_set_split(
    spark: SparkSession, folder: str, table: str = TRANSACTIONS_TABLE
) -> DataFrame:
    """Classify the keys in a table's earliest and latest extracts as added, common or removed."""
    archive = ExtractArchive(spark, folder)
    earliest_df = archive.extract(table, min(archive.run_times(table), default=None))
    return changes.compare_key_sets(
        archive.read(table), earliest_df, SNAPSHOT_TABLES[table].key
    )


def customer_change_log(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write and return the bronze change log for all customer extracts."""
    warehouse = open_target_warehouse(spark, target)
    restore_change_logs(ExtractArchive(spark, folder), warehouse, ["customers"])
    return warehouse.read(SNAPSHOT_TABLES["customers"].bronze)


def current_state(
    spark: SparkSession, folder: str, table: str = TRANSACTIONS_TABLE
) -> DataFrame:
    """Rebuild a table's current rows from its change log, each with its most recent change."""
    current_df = changes.get_current_state(
        _build_change_log(spark, folder, table), SNAPSHOT_TABLES[table].key
    )
    return current_df.drop(LOADED_AT)


def column_change_counts(
    spark: SparkSession, folder: str, table: str = "customers"
) -> DataFrame:
    """Count updated rows per load and column, to help decide which columns need history tracking."""
    return changes.count_updates_per_column(
        _build_change_log(spark, folder, table), SNAPSHOT_TABLES[table].key
    )


def latest_change_batch(
    spark: SparkSession, folder: str, table: str = "stockitems"
) -> DataFrame:
    """Return the rows inserted or updated by the latest extract that contains changes.

    Only that extract and the preceding state are needed, so earlier history is not compared.
    """
    archive = ExtractArchive(spark, folder)
    key = SNAPSHOT_TABLES[table].key
    recent_change_times = archive.change_times(table)[-2:]
    change_log = changes.build_change_log(
        archive.stored(table), key, EXTRACTED_AT, recent_change_times
    )
    return changes.get_latest_batch(change_log)


def row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the MD5 hash of the tracked attributes for every product in every extract."""
    attribute_hash = text.row_hash(*map(text.clean_text, PRODUCT.spec.attributes))
    stock_items = ExtractArchive(spark, folder).stored("stockitems")
    return stock_items.select(
        "stockitemid", EXTRACTED_AT, attribute_hash.alias("row_hash")
    )


def _build_change_log(spark: SparkSession, folder: str, table: str) -> DataFrame:
    archive = ExtractArchive(spark, folder)
    key = SNAPSHOT_TABLES[table].key
    return changes.build_change_log(
        archive.stored(table), key, EXTRACTED_AT, archive.change_times(table)
    )
