"""Archive of source extracts: one ``<table>.parquet`` per table, containing its full history."""

import copy
from collections.abc import Iterable
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from starmart.functions.dates import time_literal
from starmart.operators.changes import find_change_times
from starmart.session import map_concurrently, create_literal_df
from starmart.sources import MissingTableError, Source
from starmart.sources.files import Folder

EXTRACTED_AT = "extracted_at"
ARRIVED_AT = "arrived_at"
RUN_AT = "run_at"


class ExtractArchive(Source):
    """Reads source tables in their current state or as of an earlier point in time.

    A snapshot table holds full copies of its source, identified by ``extracted_at``. An append-only
    table records when each row first appeared in ``arrived_at``, and may contain duplicates.
    Large snapshot tables should be partitioned by ``extracted_at``, so that extracts are discovered
    by directory listing and reading one prunes all other partitions.
    """

    has_whole_extracts = True

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._cutoff: datetime | None = None
        self._offers_old_extracts = True
        self._tables: dict[str, DataFrame] = {}
        self._extract_times: dict[str, list[datetime]] = {}

    def prefetch(self, *names: str) -> "ExtractArchive":
        """Look up the schemas and extract times of several tables at once, to save waiting."""
        map_concurrently(
            self.spark, self._find_extracts, set(names) - set(self._extract_times)
        )
        return self

    def as_of(self, cutoff: datetime) -> "ExtractArchive":
        """Return a point-in-time view of the archive as of ``cutoff``."""
        view = copy.copy(self)
        view._cutoff = cutoff
        return view

    def delivered_at(self, cutoff: datetime) -> "ExtractArchive":
        """Like ``as_of``, but exclude snapshot tables whose latest extract predates ``cutoff``."""
        view = self.as_of(cutoff)
        view._offers_old_extracts = False
        return view

    def has(self, name: str) -> bool:
        """Return whether the table is available in this view of the archive."""
        if not self._holds(name):
            return False
        return self._offers_old_extracts or self._latest_extract(name) in (
            self._cutoff,
            None,
        )

    def stored(self, name: str) -> DataFrame:
        """Return the raw table, including all extracts and duplicate rows."""
        if name not in self._tables:
            self._require_any(name)
            path = f"{self._folder.path}/{name}.parquet"
            df = self.spark.read.parquet(path)
            if EXTRACTED_AT in df.columns and self._partition_times(name):
                # Partition type inference would interpret the value in the session time zone.
                schema = df.drop(EXTRACTED_AT).schema.add(
                    EXTRACTED_AT, TimestampNTZType()
                )
                df = self.spark.read.schema(schema).parquet(path)
            self._tables[name] = df
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Read a snapshot table's latest extract, or any other table's rows up to the cutoff."""
        df = self.stored(name)
        if EXTRACTED_AT in df.columns:
            return self.extract(name, self._latest_extract(name))
        if self._cutoff is not None and ARRIVED_AT in df.columns:
            return df.where(F.col(ARRIVED_AT) <= time_literal(self._cutoff))
        return df

    def extract(self, name: str, extracted_at: datetime | None) -> DataFrame:
        """Return one extract of a snapshot table, or no rows if ``extracted_at`` is ``None``."""
        predicate = (
            F.col(EXTRACTED_AT) == time_literal(extracted_at)
            if extracted_at
            else F.lit(False)
        )
        return self.stored(name).where(predicate).drop(EXTRACTED_AT)

    def size_in_bytes(self, name: str) -> int:
        """Return the size of a table's files across all extracts, or 0 if it does not exist."""
        path = f"{self._folder.path}/{name}.parquet"
        return Folder(self.spark, path).size_in_bytes() if self._holds(name) else 0

    def run_times(self, *names: str) -> list[datetime]:
        """Return the tables' distinct extract times up to the cutoff, oldest first."""
        self.prefetch(*names)
        self._require_any(*names)
        return self._so_far(
            {timestamp for name in names for timestamp in self._extract_times[name]}
        )

    def change_times(self, name: str) -> list[datetime]:
        """Return the times of the first extract and each extract with changes, up to the cutoff."""
        return self._so_far(find_change_times(self.stored(name), EXTRACTED_AT))

    def read_at_runs(self, name: str, run_times: list[datetime]) -> DataFrame:
        """Read a snapshot table as of each run time, adding that time as ``run_at``.

        The table is scanned once and joined to a broadcast lookup with one row per run.
        """
        run_extracts_df = create_literal_df(
            self.spark,
            [
                (run_at, self.as_of(run_at)._latest_extract(name))
                for run_at in run_times
            ],
            f"{RUN_AT} timestamp_ntz, {EXTRACTED_AT} timestamp_ntz",
        )
        return (
            self.stored(name)
            .join(F.broadcast(run_extracts_df), EXTRACTED_AT)
            .drop(EXTRACTED_AT)
        )

    def _holds(self, name: str) -> bool:
        return name in self._tables or self._folder.contains(f"{name}.parquet")

    def _require_any(self, *names: str) -> None:
        if not any(map(self._holds, names)):
            raise MissingTableError(
                f"{self._folder.path} holds no {' or '.join(names)} table"
            )

    def _so_far(self, timestamps: Iterable[datetime]) -> list[datetime]:
        return sorted(
            ts for ts in timestamps if self._cutoff is None or ts <= self._cutoff
        )

    def _latest_extract(self, name: str) -> datetime | None:
        return max(self.run_times(name), default=None)

    def _find_extracts(self, name: str) -> None:
        """Cache the table's extract times, one per source run."""
        timestamps = []
        if self._holds(name) and EXTRACTED_AT in self.stored(name).columns:
            timestamps_df = self.stored(name).select(EXTRACTED_AT).distinct()
            timestamps = self._partition_times(name) or [
                row[0] for row in timestamps_df.collect()
            ]
        self._extract_times[name] = timestamps

    def _partition_times(self, name: str) -> list[datetime]:
        parts = (
            entry.partition("=") for entry in self._folder.names(f"{name}.parquet")
        )
        return [
            datetime.fromisoformat(unquote(value))
            for key, _, value in parts
            if key == EXTRACTED_AT
        ]
