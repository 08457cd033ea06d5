"""Validate, parse and profile landed CSV files, stored one file per DataFrame row.

The input has ``file_id``, the file contents in ``csv_text`` and the schema sidecar in
``schema_json``; either text is null if its file is missing. Any other columns are file metadata
and are passed through. Each file has its own header and is processed independently.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from starmart.functions.csv_text import (
    is_number,
    is_well_formed,
    parse_field,
    split_fields,
    split_records,
)
from starmart.functions.numbers import percent
from starmart.operators.joins import join_many_to_one
from starmart.session import checkpoint
from starmart.sources.sidecar import (
    SPARK_TYPES,
    is_valid_sidecar,
    parse_sidecar_entries,
    spark_type_name,
)

RECORDS_PER_CHUNK = 1000

# SQL types whose values are validated; all other types accept any text.
CHECKED_TYPES = ("bigint", "integer", "date", "numeric")


def audit_files(files_df: DataFrame, date_column: str) -> DataFrame:
    """Validate each file against its sidecar and return ``complete`` and ``sound`` flags.

    A file is ``complete`` if both the CSV and the sidecar exist. It is ``sound`` (valid) if the
    sidecar is readable and matches the header, and all records are well formed, populate the
    required columns and contain valid integers, numbers and dates. The result also includes the
    ``records`` count and the ``latest_date`` in ``date_column``.
    """
    is_complete = F.col("csv_text").isNotNull() & F.col("schema_json").isNotNull()
    metadata_columns = [*_get_metadata_columns(files_df), "complete"]
    records_df = _parse_and_check_records(files_df.withColumn("complete", is_complete))
    is_invalid = F.col("misshapen") | _violates_sidecar()
    validation_df = records_df.select(
        *metadata_columns,
        is_invalid.alias("faulty"),
        F.col("fields").isNotNull().alias("is_record"),
        parse_field(_get_field(F.lit(date_column)), DateType()).alias("day"),
    )
    return validation_df.groupBy(*metadata_columns).agg(
        (~F.bool_or("faulty")).alias("sound"),
        F.count_if("is_record").alias("records"),
        F.max("day").alias("latest_date"),
    )


def _to_validation_rule(entry: Column) -> Column:
    """Convert a sidecar entry to a validation rule: a type index and a required flag."""
    type_index = F.array_position(
        F.lit(list(CHECKED_TYPES)), F.lower(entry["data_type"])
    )
    return F.struct(
        type_index.alias("type"), (entry["is_nullable"] == "NO").alias("required")
    )


def _violates_sidecar() -> Column:
    has_violation = F.array_contains(
        F.zip_with("fields", "rules", _violates_rule), True
    )
    return F.coalesce(has_violation, F.lit(False))


def _violates_rule(field: Column, rule: Column) -> Column:
    violation = F.when(field == "", rule["required"])
    for type_index, type_name in enumerate(CHECKED_TYPES, start=1):
        parse_failed = parse_field(field, SPARK_TYPES[type_name]).isNull()
        is_invalid = ~is_number(field) if type_name == "numeric" else parse_failed
        violation = violation.when(rule["type"] == type_index, is_invalid)
    return violation.otherwise(False)


def parse_valid_files(
    files_df: DataFrame, schema: StructType, by_sidecar: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the records of valid files, and each file's ``records`` count and ``sound`` flag.

    Columns are matched by header name: extra columns are dropped and missing ones are null. A
    single malformed record, invalid value or missing non-nullable value rejects the whole file, as
    does a missing CSV or a missing, unreadable or stale sidecar. ``record_number`` preserves the
    order within a file. Values are validated against ``schema``. With ``by_sidecar`` they are
    validated against the file's sidecar, and nullable values that don't match ``schema`` are null.
    """
    metadata_columns = _get_metadata_columns(files_df)
    raw_df = _parse_and_check_records(files_df).select(
        *metadata_columns,
        "record_number",
        (F.col("misshapen") | (_violates_sidecar() & by_sidecar)).alias("faulty"),
        *[_get_field(F.lit(name)).alias(name) for name in schema.names],
    )
    is_record = F.col("record_number") > 0
    checked_columns = [
        column for column in schema if not (by_sidecar and column.nullable)
    ]
    violates_schema = reduce(
        operator.or_, map(_violates_column_schema, checked_columns), F.lit(False)
    )
    typed_columns = {
        column.name: parse_field(F.col(column.name), column.dataType)
        for column in schema
    }
    records_df = checkpoint(
        raw_df.withColumns(
            {**typed_columns, "faulty": F.col("faulty") | (is_record & violates_schema)}
        )
    )
    file_status_df = records_df.groupBy(*metadata_columns).agg(
        (~F.bool_or("faulty")).alias("sound"), F.count_if(is_record).alias("records")
    )
    rejected_files_df = records_df.where("faulty").select("file_id").distinct()
    valid_df = join_many_to_one(
        records_df.where(is_record), rejected_files_df, "file_id", "left_anti"
    )
    return valid_df.drop("faulty"), file_status_df


def _violates_column_schema(column: StructField) -> Column:
    raw_value = F.col(column.name)
    parse_failed = parse_field(raw_value, column.dataType).isNull()
    return F.when(raw_value != "", parse_failed).otherwise(not column.nullable)


def profile_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``nr_records``, ``nr_columns``, ``pk`` and ``pk_uniqueness``.

    No schema is needed. The primary key is inferred as the first column whose name ends in "id".
    Its values are compared as strings, and an empty field counts as a value.
    """
    metadata_columns = _get_metadata_columns(files_df)
    chunks_df = _split_into_chunks(
        files_df.where(F.col("csv_text").isNotNull()).drop("schema_json")
    )
    inferred_pk = F.get(
        F.filter("header", lambda name: F.lower(name).endswith("id")), 0
    )
    column_count = F.coalesce(F.array_size("header"), F.lit(0))
    records_df = _explode_records(
        chunks_df.withColumns({"pk": inferred_pk, "nr_columns": column_count})
    )
    counts_df = records_df.groupBy(*metadata_columns, "nr_columns", "pk").agg(
        F.count("fields").alias("nr_records"),
        F.count_distinct(_get_field(F.col("pk"))).alias("keys"),
    )
    return counts_df.select(
        *metadata_columns,
        "nr_records",
        "nr_columns",
        F.coalesce("pk", F.lit("")).alias("pk"),
        F.when(F.col("pk").isNotNull(), percent("keys", "nr_records")).alias(
            "pk_uniqueness"
        ),
    )


def list_sidecar_columns(
    files_df: DataFrame, table_column: str, order: Sequence[str]
) -> DataFrame:
    """List every column found in each table's readable sidecars, to report schema drift.

    ``position`` and ``column_type`` come from the first occurrence in ``order``. ``kept`` is true
    if the table's first sidecar has the column, and ``files`` counts the sidecars that have it.
    """
    sidecars_df = _with_columns_evaluated_once(
        files_df, sidecar=parse_sidecar_entries(F.col("schema_json"))
    )
    entries_df = sidecars_df.where(is_valid_sidecar(F.col("sidecar"))).select(
        table_column,
        F.struct(*order).alias("file"),
        F.posexplode_outer("sidecar").alias("index", "entry"),
    )
    columns_df = entries_df.groupBy(
        table_column, F.lower("entry.column_name").alias("column_name")
    ).agg(
        F.min(F.struct("file", "index", "entry.data_type")).alias("first"),
        F.count_distinct("file").alias("files"),
    )
    first_file = F.min("first.file").over(Window.partitionBy(table_column))
    return columns_df.select(
        table_column,
        "column_name",
        (F.col("first.index") + 1).alias("position"),
        spark_type_name(F.col("first.data_type")).alias("column_type"),
        (F.col("first.file") == first_file).alias("kept"),
        "files",
    ).where(F.col("column_name").isNotNull())


def _get_metadata_columns(files_df: DataFrame) -> list[str]:
    return [
        name for name in files_df.columns if name not in ("csv_text", "schema_json")
    ]


def _parse_and_check_records(files_df: DataFrame) -> DataFrame:
    """Explode files into records with sidecar ``rules``; ``misshapen`` flags structural errors."""
    sidecar_json = F.when(F.col("csv_text").isNotNull(), F.col("schema_json"))
    parsed_df = _with_columns_evaluated_once(
        files_df, sidecar=parse_sidecar_entries(sidecar_json)
    )
    header = F.col("header")
    matches_sidecar = is_valid_sidecar(F.col("sidecar")) & (
        header.isNull() | (header == F.col("sidecar.column_name"))
    )
    chunks_df = _split_into_chunks(parsed_df.drop("schema_json")).withColumns(
        {
            "described": matches_sidecar,
            "rules": F.transform("sidecar", _to_validation_rule),
        }
    )
    records_df = _explode_records(chunks_df.drop("sidecar"))
    has_valid_structure = is_well_formed(F.col("record")) & (
        F.array_size("fields") == F.array_size(header)
    )
    return records_df.withColumn(
        "misshapen",
        ~(F.col("described") & F.coalesce(has_valid_structure, F.lit(True))),
    )


def _split_into_chunks(files_df: DataFrame) -> DataFrame:
    """Split files into chunks of records and repartition, so large files are parsed in parallel."""
    split_df = _with_columns_evaluated_once(
        files_df, records=split_records(F.col("csv_text"))
    ).drop("csv_text")
    last_index = F.greatest(F.array_size("records") - 1, F.lit(0))
    chunks = F.transform(
        F.sequence(F.lit(0), last_index, F.lit(RECORDS_PER_CHUNK)),
        lambda start: F.struct(
            start.alias("chunk_start"),
            F.slice("records", start + 1, RECORDS_PER_CHUNK).alias("chunk"),
        ),
    )
    passthrough_columns = [name for name in split_df.columns if name != "records"]
    with_header_df = split_df.withColumn("header", split_fields(F.get("records", 0)))
    return with_header_df.select(
        *passthrough_columns, "header", F.inline(chunks)
    ).repartition("file_id", "chunk_start")


def _explode_records(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into one row per record, with its parsed ``fields``.

    Each file also gets a header row with ``record_number`` 0 and null ``fields``, so that files
    without records still appear in the output.
    """
    exploded_df = chunks_df.select(
        "*", F.posexplode_outer("chunk").alias("index", "record")
    ).drop("chunk")
    record_number = F.coalesce(F.col("chunk_start") + F.col("index"), F.lit(0))
    fields = F.when(record_number > 0, split_fields(F.col("record")))
    return _with_columns_evaluated_once(
        exploded_df, record_number=record_number, fields=fields
    )


def _get_field(name: Column) -> Column:
    """Return a field's raw value by header name, or null if the header or record lacks it."""
    position = F.array_position("header", name).cast("int")
    return F.get("fields", position - 1)


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator, so Spark doesn't inline them into later filters."""
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline_outer(F.array(values)))
