"""Warehouse storage: Parquet tables in bronze, silver and gold layers under one root path."""

import json
import threading
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.columns import align_to_schema
from starmart.sources import MissingTableError, catalog
from starmart.sources.files import Folder, Version, VersionedFolder

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")

# Separate from the medallion layers: intermediate results that loads cache and can always recompute.
WORKING_LAYER = "working"

_CATALOGS = "catalogs"

# Every refresh rewrites the fact tables, and zstd compresses their IDs much better than Snappy.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Table:
    """A warehouse table. If no ``schema`` is declared, it is taken from the first load.

    A table is partitioned either by its own columns or by ``hidden`` partition columns: integers
    that are computed from a SQL expression on write and are not exposed to readers.
    """

    layer: str
    name: str
    schema: StructType | None = field(default=None, compare=False, repr=False)
    partition_by: tuple[str, ...] = field(default=(), compare=False)
    hidden: Mapping[str, str] = field(default_factory=dict, compare=False)

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    def with_hidden(self, df: DataFrame) -> DataFrame:
        """Add the table's hidden partition columns to ``df``."""
        return _with_computed_columns(df, self.hidden)


@dataclass(frozen=True)
class _Layout:
    """The schema, partitioning and lineage stored in a table's metadata file."""

    schema: StructType
    partition_by: tuple[str, ...] = ()
    hidden: Mapping[str, str] = field(default_factory=dict)
    built_from: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, version: Version) -> "_Layout":
        metadata = json.loads(version.description)
        return cls(**metadata | {"schema": StructType.fromJson(metadata["schema"])})

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    def writer(self, df: DataFrame) -> DataFrameWriter:
        aligned_df = _with_computed_columns(
            align_to_schema(df, self.schema), self.hidden
        )
        writer = aligned_df.write.option("compression", COMPRESSION)
        return writer.partitionBy(*self.partition_by, *self.hidden)


class Warehouse:
    """Creates, reads, appends to and replaces the tables under ``root``.

    All state is stored on the file system, so any process can open the warehouse by its path. Only
    one process may write at a time. Replacing a table is atomic; see ``VersionedFolder``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._append_locks: dict[Table, threading.Lock] = {}

    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""
        return self._versions(table).current() is not None

    def create(self, table: Table) -> None:
        """Create an empty table with its declared schema if it does not exist."""
        if not self.exists(table):
            self._publish(
                table, _Layout(table.schema, table.partition_by, table.hidden)
            )

    def read(self, table: Table, partition_filter: Column | None = None) -> DataFrame:
        """Read the table, optionally pruning its hidden partitions with ``partition_filter``.

        Later appends and replacements do not affect the returned DataFrame. Do not combine reads
        from before and after an append in one plan: they share a path, so Spark would treat them
        as the same scan.
        """
        version = self._current(table)
        layout = _Layout.of(version)
        read_schema = StructType([*layout.schema])
        for name in layout.hidden:
            read_schema.add(name, "integer")
        df = self.spark.read.schema(read_schema).parquet(version.path)
        if layout.hidden:
            return (
                df if partition_filter is None else df.where(partition_filter)
            ).drop(*layout.hidden)
        # Restore the column order, since Spark moves partition columns to the end.
        return align_to_schema(df, layout.schema) if layout.partition_by else df

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, dropping extra columns and filling missing ones with nulls.

        The first append creates the table, which becomes visible only once the write completes.
        """
        # Jobs writing to the same folder share a staging directory, so appends must be serialized.
        with self._append_locks.setdefault(table, threading.Lock()):
            version = self._versions(table).current()
            if version is None:
                self.replace(table, df)
            else:
                _Layout.of(version).writer(df).mode("append").parquet(version.path)
                self._update_catalogs(table)

    def replace(
        self, table: Table, df: DataFrame, built_from: Iterable[Table] = ()
    ) -> None:
        """Atomically overwrite the table. ``df`` may be derived from the table itself.

        The version IDs of the ``built_from`` tables are recorded as lineage for ``unchanged_inputs``.
        """
        schema = table.schema or df.schema
        input_versions = self.editions(built_from)
        self._publish(
            table, _Layout(schema, table.partition_by, table.hidden, input_versions), df
        )

    def overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. Call inside a ``revising`` block."""
        version = self._current(table)
        writer = (
            _Layout.of(version).writer(df).option("partitionOverwriteMode", "dynamic")
        )
        writer.mode("overwrite").parquet(version.path)
        self._update_catalogs(table)

    @contextmanager
    def revising(
        self, table: Table, built_from: Iterable[Table] = ()
    ) -> Iterator[None]:
        """Wrap a non-atomic, in-place update of a table.

        The revision is incremented first, so downstream tables are considered stale even if the
        update fails partway. Lineage is recorded only after the update completes.
        """
        versions = self._versions(table)
        layout = _Layout.of(self._current(table))
        versions.revise(replace(layout, built_from={}).to_json())
        yield
        versions.revise(replace(layout, built_from=self.editions(built_from)).to_json())

    def truncate(self, table: Table) -> None:
        """Remove all rows from the table, preserving its schema."""
        self._publish(table, replace(_Layout.of(self._current(table)), built_from={}))

    def partition_values(self, table: Table) -> list[str]:
        """List the values of the table's first partition column without reading any data files."""
        names = Folder(self.spark, self._current(table).path).names()
        return [name.partition("=")[2] for name in names if "=" in name]

    def size_in_bytes(self, table: Table) -> int:
        """Return the size of the table's files, which Spark also uses for join planning."""
        return Folder(self.spark, self._current(table).path).size_in_bytes()

    def editions(self, tables: Iterable[Table]) -> dict[str, str]:
        """Map each table name to a version ID that changes whenever it is replaced or revised."""
        return {str(table): self._current(table).edition for table in tables}

    def unchanged_inputs(self, *tables: Table) -> set[Table]:
        """Return the inputs common to all ``tables`` that are still at their recorded version ID."""
        lineages = [
            set(_Layout.of(self._current(table)).built_from.items()) for table in tables
        ]
        inputs = {
            Table(*name.split(".")): version_id
            for name, version_id in set.intersection(*lineages)
        }
        return {
            upstream
            for upstream, version_id in inputs.items()
            if self._current(upstream).edition == version_id
        }

    def tables(self, layers: Iterable[str] = LAYERS) -> list[Table]:
        """List all existing tables, ordered by layer."""
        candidates = [
            Table(layer, name)
            for layer in layers
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
        ]
        return [table for table in candidates if self.exists(table)]

    def superseded(self) -> list[str]:
        """Return the paths of superseded table versions, which new readers no longer need."""
        tables = self.tables([*LAYERS, WORKING_LAYER])
        return [path for table in tables for path in self._versions(table).superseded()]

    def report_path(self, name: str) -> str:
        """Return the storage path of the named report."""
        return f"{self.root}/reports/{name}"

    def register(self, prefix: str = "") -> None:
        """Register the tables in the SQL catalog, in databases named ``<prefix><layer>``.

        The prefix is persisted, so every later write also refreshes its table's catalog entry.
        """
        for layer in LAYERS:
            catalog.create_database(
                self.spark, f"{prefix}{layer}", f"{self.root}/{layer}"
            )
        if prefix not in self._catalog_prefixes():
            Folder(self.spark, f"{self.root}/{_CATALOGS}").create_text(
                f"prefix-{prefix}", ""
            )
        for table in self.tables():
            self._expose(table, prefix)

    def _publish(
        self, table: Table, layout: _Layout, df: DataFrame | None = None
    ) -> None:
        write_fn = None if df is None else layout.writer(df).parquet
        self._versions(table).publish(layout.to_json(), write_fn)
        self._update_catalogs(table)

    def _catalog_prefixes(self) -> list[str]:
        names = Folder(self.spark, f"{self.root}/{_CATALOGS}").names()
        return [name.removeprefix("prefix-") for name in names if "." not in name]

    def _update_catalogs(self, table: Table) -> None:
        for prefix in self._catalog_prefixes() if table.layer in LAYERS else ():
            self._expose(table, prefix)

    def _expose(self, table: Table, prefix: str) -> None:
        database = f"{prefix}{table.layer}"
        version = self._current(table)
        layout = _Layout.of(version)
        catalog.create_database(self.spark, database, f"{self.root}/{table.layer}")
        catalog.register_external_table(
            self.spark,
            database,
            table.name,
            version.path,
            layout.schema,
            layout.partition_by,
        )

    def _versions(self, table: Table) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{table.layer}/{table.name}")

    def _current(self, table: Table) -> Version:
        version = self._versions(table).current()
        if version is None:
            raise MissingTableError(f"{table} does not exist in {self.root}")
        return version


def _with_computed_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {name: F.expr(sql_expr) for name, sql_expr in expressions.items()}
    )
