"""Registration of external tables in the session's SQL catalog, which does not own their data."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def create_database(spark: SparkSession, database: str, path: str) -> None:
    """Create a catalog database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_string_literal(path)}"
    )


def register_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Create or refresh an external table over the Parquet files in ``path`` and its subfolders."""
    qualified_name = f"`{database}`.`{table}`"
    location = _sql_string_literal(path)
    layout_clause = "OPTIONS (recursiveFileLookup 'true')"
    if partition_by:
        layout_clause = f"PARTITIONED BY ({', '.join(partition_by)})"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema.toNullable().toDDL()}) "
        f"USING parquet {layout_clause} LOCATION {location}"
    )
    spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
    if partition_by:
        spark.catalog.recoverPartitions(qualified_name)
    spark.catalog.refreshTable(qualified_name)


def _sql_string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
