"""File stream source and helpers for running micro-batch loads with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.sources.files import Folder
from starmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FileFeed:
    """A landing directory of Parquet files with a declared schema, read recursively."""

    path: str
    schema: StructType | str
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame that reads the files in arrival order."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.path)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    stream_name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch of ``stream_df``.

    The query resumes from its checkpoint in the warehouse. It stops after processing all available
    data, unless ``every`` sets a trigger interval such as "5 minutes".
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", _progress_path(warehouse, stream_name)
    ).start()


def get_or_create_load_time(
    warehouse: Warehouse, stream_name: str, batch_id: int
) -> tuple[datetime, bool]:
    """Return the time of a batch's first attempt and whether the current attempt is a replay.

    The timestamp is saved in the checkpoint directory before anything else is written, so every
    attempt at a batch uses the same load time for its rows and its ledger entry.
    """
    checkpoint_dir = Folder(warehouse.spark, _progress_path(warehouse, stream_name))
    file_name = f"load_times/{batch_id}"
    is_replay = checkpoint_dir.contains(file_name)
    if not is_replay:
        checkpoint_dir.create_text(
            file_name, datetime.now(UTC).replace(tzinfo=None).isoformat()
        )
    return datetime.fromisoformat(checkpoint_dir.read_text(file_name)), is_replay


def _progress_path(warehouse: Warehouse, stream_name: str) -> str:
    return f"{warehouse.root}/streams/{stream_name}"
