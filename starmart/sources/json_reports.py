"""Reports stored as JSON Lines. Each save creates a new version and retains the earlier ones."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.sources import MissingTableError
from starmart.sources.files import Version, VersionedFolder

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def save_report(df: DataFrame, path: str) -> DataFrame:
    """Save ``df`` as a new version of the report at ``path`` and return the saved data."""
    spark = df.sparkSession
    writer = df.write.options(**_JSON_OPTIONS)
    return _read_version(
        spark, VersionedFolder(spark, path).publish(df.schema.json(), writer.json)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the report at ``path``."""
    version = VersionedFolder(spark, path).current()
    if version is None:
        raise MissingTableError(f"There is no report in {path}")
    return _read_version(spark, version)


def _read_version(spark: SparkSession, version: Version) -> DataFrame:
    schema = StructType.fromJson(json.loads(version.description))
    return spark.read.schema(schema).options(**_JSON_OPTIONS).json(version.path)
