"""Streaming versions of the incremental bronze load and the dimension merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import time_literal
from starmart.operators.columns import LOADED_AT, with_audit_columns
from starmart.operators.increments import key_range_predicate
from starmart.plans import ledger
from starmart.plans.bronze import append_new_rows
from starmart.plans.gold import merge_dimension
from starmart.plans.ledger import INCREMENTAL, LoadEntry
from starmart.plans.model import SOURCE_NAME, Dimension, SourceTable
from starmart.plans.silver import STAGING_SPECS
from starmart.sources.archive import EXTRACTED_AT
from starmart.sources.warehouse import Warehouse
from starmart.streaming.batches import FileFeed, get_or_create_load_time, start


def stream_to_bronze(
    warehouse: Warehouse, source: FileFeed, table: SourceTable, every: str | None = None
) -> StreamingQuery:
    """Append incoming rows to an incremental bronze table, deduplicated by key.

    Each batch gets exactly one ledger entry. If a batch fails at any point, its replay completes
    it, and the entry counts the rows inserted across all attempts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        loaded_at, is_replay = get_or_create_load_time(warehouse, table.name, batch_id)
        if is_replay and ledger.has_entry(warehouse, table.name, loaded_at):
            return
        audited_df = with_audit_columns(batch_df, loaded_at, SOURCE_NAME)
        counts = append_new_rows(warehouse, table.bronze, audited_df, *table.key)
        if is_replay:
            is_from_batch = key_range_predicate(batch_df, *table.key) & (
                F.col(LOADED_AT) == time_literal(loaded_at)
            )
            counts = counts | {
                "rows_inserted": warehouse.read(table.bronze)
                .where(is_from_batch)
                .count()
            }
        ledger.record(
            warehouse, [LoadEntry(table.name, INCREMENTAL, loaded_at, **counts)]
        )

    return start(
        source.stream(warehouse.spark), process_batch, warehouse, table.name, every
    )


def stream_to_dimension(
    warehouse: Warehouse,
    source: FileFeed,
    dimension: Dimension,
    every: str | None = None,
) -> StreamingQuery:
    """Merge incoming extracts into a dimension that is staged from a single source table.

    Each extract is effective from its ``extracted_at``. Extracts must arrive in that order, but a
    batch may contain several extracts or only part of one.
    """
    staging_spec = STAGING_SPECS[dimension.staging]
    if len(staging_spec.inputs) > 1:
        raise ValueError(
            f"{dimension.table} is made from several tables: {staging_spec.inputs}"
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        staged_df = staging_spec.transform(batch_df, per=[EXTRACTED_AT])
        merge_dimension(warehouse, dimension, staged_df, F.col(EXTRACTED_AT))

    return start(
        source.stream(warehouse.spark),
        process_batch,
        warehouse,
        dimension.table.name,
        every,
    )
