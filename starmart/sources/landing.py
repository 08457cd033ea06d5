"""Landing zone of CSV extracts and schema sidecars, for sources the warehouse cannot connect to."""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.functions.csv_text import parse_field, serialize_field
from starmart.session import create_literal_df
from starmart.sources import MissingTableError, Source
from starmart.sources.files import Folder, VersionedFolder
from starmart.sources.sidecar import schema_to_sidecar, sidecar_to_schema

# RFC 4180 format, preserving values exactly, including leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_LINE_SEPARATOR = "\n"

# Subfolder where external exporters write the ``<table>.json`` sidecar for each ``<table>.csv``.
SIDECAR_FOLDER = "_schema"


@dataclass(frozen=True)
class _CsvExtract:
    """A table's CSV path and sidecar JSON. If ``line_end`` is ``None``, it is auto-detected."""

    path: str
    sidecar: str
    line_end: str | None = None


class LandingFolder(Source):
    """Stores each table's latest extract as CSV part files with a ``_schema.json`` sidecar.

    If a table has no such extract, reads fall back to a single ``<table>.csv`` with
    ``_schema/<table>.json``, the layout used by external exporters. CSV cannot distinguish empty
    strings from nulls, so both are read back as null. All other values round-trip unchanged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def write(
        self, name: str, df: DataFrame, required_columns: Collection[str] = ()
    ) -> None:
        """Replace the table's extract. Every part file has a header, even if it has no rows."""
        serialized_df = df.select(
            *[serialize_field(df[f.name], f.dataType).alias(f.name) for f in df.schema]
        )
        if len(serialized_df.columns) == 1:
            # A single null would produce a blank line, which readers skip; empty strings are quoted.
            serialized_df = serialized_df.fillna("")
        sidecar = json.dumps(schema_to_sidecar(df.schema, required_columns), indent=2)
        writer = serialized_df.write.options(**_CSV_OPTIONS, lineSep=_LINE_SEPARATOR)
        self._versions(name).publish(sidecar, writer.csv)

    def has(self, name: str) -> bool:
        """Return whether a complete extract of the table has landed."""
        return self._find(name) is not None

    def sidecar(self, name: str) -> list[dict[str, str]]:
        """Return the parsed entries of the extract's sidecar."""
        return json.loads(self._current(name).sidecar)

    def read(self, name: str) -> DataFrame:
        """Read the extract with its sidecar schema. A wrong header or invalid value fails the job."""
        extract = self._current(name)
        schema = sidecar_to_schema(extract.sidecar)
        raw_df = (
            self.spark.read.options(**_CSV_OPTIONS)
            .options(multiLine="true", enforceSchema="false", mode="FAILFAST")
            .schema(
                StructType(
                    [StructField(col_name, StringType()) for col_name in schema.names]
                )
            )
            .csv(extract.path, lineSep=extract.line_end)
        )
        return raw_df.select(
            *[_cast_field(raw_df[field.name], field) for field in schema]
        )

    def _versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def _find(self, name: str) -> _CsvExtract | None:
        version = self._versions(name).current()
        if version is not None:
            return _CsvExtract(version.path, version.description, _LINE_SEPARATOR)
        folder = Folder(self.spark, self.path)
        sidecar_path = f"{SIDECAR_FOLDER}/{name}.json"
        if folder.contains(f"{name}.csv") and folder.contains(sidecar_path):
            return _CsvExtract(
                f"{self.path}/{name}.csv", folder.read_text(sidecar_path)
            )
        return None

    def _current(self, name: str) -> _CsvExtract:
        extract = self._find(name)
        if extract is None:
            raise MissingTableError(f"No extract of {name} has landed in {self.path}")
        return extract


def read_landed_files(spark: SparkSession, folder_glob: str) -> DataFrame:
    """Return one row per ``<table>.csv`` and its sidecar in the folders matching ``folder_glob``.

    The files are not validated; the result is the input to ``operators.csv_files``. ``source_db``
    is the folder name, and ``landed_at`` is the later modification time of the CSV and its sidecar.
    """
    csv_df = _read_whole_text_files(spark, folder_glob, "", "csv").toDF(
        "stem", "csv_at", "csv_text"
    )
    sidecars_df = _read_whole_text_files(
        spark, folder_glob, f"/{SIDECAR_FOLDER}", "json"
    )
    files_df = csv_df.join(
        sidecars_df.toDF("stem", "sidecar_at", "schema_json"), "stem", "full_outer"
    )
    landed_at = F.greatest("csv_at", "sidecar_at").cast("timestamp_ntz")
    path_parts = F.split("stem", "/")
    return files_df.select(
        F.xxhash64("stem").alias("file_id"),
        F.element_at(path_parts, -1).alias("table_name"),
        F.element_at(path_parts, -2).alias("source_db"),
        F.convert_timezone(None, F.lit("UTC"), landed_at).alias("landed_at"),
        "schema_json",
        "csv_text",
    )


def _read_whole_text_files(
    spark: SparkSession, folder_glob: str, subfolder: str, extension: str
) -> DataFrame:
    """Return each file's path (without subfolder and extension), modification time and content."""
    try:
        files_df = spark.read.format("binaryFile").load(
            f"{folder_glob}{subfolder}/*.{extension}"
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files_df = create_literal_df(
            spark, [], "path string, modificationTime timestamp, content binary"
        )
    stem = F.regexp_replace("path", rf"{subfolder}(/[^/]+)\.{extension}\z", "$1")
    return files_df.select(stem, "modificationTime", F.col("content").cast("string"))


def _cast_field(raw_value: Column, field: StructField) -> Column:
    error_message = F.concat(
        F.lit(f"Not a {field.dataType.simpleString()} in {field.name}: "), raw_value
    )
    cast_error = F.when(raw_value != "", F.raise_error(error_message))
    return F.coalesce(parse_field(raw_value, field.dataType), cast_error).alias(
        field.name
    )
