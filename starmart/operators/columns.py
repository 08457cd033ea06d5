"""Column helpers for aligning to a schema, adding audit columns and unioning DataFrames."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starmart.functions.dates import time_literal

LOADED_AT = "_loaded_at"
SOURCE = "_source"


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, dropping extra columns and filling missing ones with null."""
    source_columns = {name.lower(): _quote_identifier(name) for name in df.columns}

    def build_cast_expr(field: StructField) -> str:
        value = source_columns.get(field.name.lower(), "NULL")
        return f"CAST({value} AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"

    return df.selectExpr(*map(build_cast_expr, schema))


def _quote_identifier(name: str) -> str:
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def with_audit_columns(df: DataFrame, run_at: datetime, source_name: str) -> DataFrame:
    """Add the load timestamp and source system to every row."""
    return df.withColumns({LOADED_AT: time_literal(run_at), SOURCE: F.lit(source_name)})


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Drop the columns whose names start with an underscore."""
    return df.drop(*[name for name in df.columns if name.startswith("_")])


def with_label_columns(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify a DataFrame's rows after a union."""
    return df.select(*[F.lit(value).alias(name) for name, value in labels.items()], "*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine one-row summaries with different columns into a single row, without a join."""
    unioned = union_all(summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
