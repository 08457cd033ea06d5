"""Metric queries for the warehouse quality checks. Each scans its input tables once.

Functions whose names end in ``figures`` return a few rows of metric name, value and status.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import with_label_columns, union_all
from starmart.operators.dimensions import history_faults, open_rows
from starmart.operators.quality import (
    FAIL,
    PASS,
    WARN,
    dangling_counts,
    profile_dimension,
)
from starmart.plans import model
from starmart.plans.ledger import ERROR
from starmart.plans.model import Dimension, Fact
from starmart.session import map_concurrently, create_literal_df
from starmart.sources.warehouse import Table, Warehouse


def orphan_report(warehouse: Warehouse) -> DataFrame:
    """Count orphan rows per ``fact`` and ``key_column``, setting ``failed`` if there are any."""
    counts = union_all(
        with_label_columns(
            _count_orphans(warehouse, fact, fact.foreign_keys), fact=fact.table.name
        )
        for fact in model.FACTS
    )
    return counts.withColumn("failed", F.col("orphans") > 0)


def history_report(warehouse: Warehouse) -> DataFrame:
    """Count SCD Type 2 history violations per ``dimension``, setting ``failed`` if there are any."""
    violations_df = union_all(
        with_label_columns(
            history_faults(warehouse.read(dim.table), dim.spec),
            dimension=dim.table.name,
        )
        for dim in model.DIMENSIONS
    )
    count_columns = violations_df.drop("dimension", "versions").columns
    return violations_df.withColumn("failed", F.greatest(*count_columns) > 0)


def layer_counts(
    warehouse: Warehouse, tables: Sequence[Table] = model.ALL_TABLES
) -> DataFrame:
    """Return each table's ``row_count`` and ``status``.

    Missing tables fail. Empty tables produce a warning, except for the ledger.
    """

    def count_rows(table: Table) -> DataFrame | None:
        if not warehouse.exists(table):
            return None
        count_df = warehouse.read(table).agg(F.count("*").alias("row_count"))
        return with_label_columns(count_df, layer=table.layer, table_name=table.name)

    counts_by_table = dict(
        zip(tables, map_concurrently(warehouse.spark, count_rows, tables), strict=True)
    )
    missing_df = create_literal_df(
        warehouse.spark,
        [
            (table.layer, table.name, None)
            for table, df in counts_by_table.items()
            if df is None
        ],
        "layer string, table_name string, row_count bigint",
    )
    counts = union_all(
        [missing_df, *[df for df in counts_by_table.values() if df is not None]]
    )
    is_empty = (F.col("row_count") == 0) & (F.col("table_name") != model.LEDGER.name)
    status = (
        F.when(F.col("row_count").isNull(), FAIL).when(is_empty, WARN).otherwise(PASS)
    )
    return counts.withColumn("status", status)


def table_size_figures(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each table by qualified name."""
    qualified_name = F.concat_ws(".", "layer", "table_name")
    return layer_counts(warehouse).select(qualified_name, "row_count", "status")


def orphan_figures(warehouse: Warehouse, fact: Fact, keys: Sequence[str]) -> DataFrame:
    """Count the fact rows with no current dimension row, per foreign key.

    These occur, for example, when a dimension is merged without reloading the fact.
    """
    counts = _count_orphans(warehouse, fact, keys)
    return counts.withColumn("status", _check_status(F.col("orphans") > 0))


def unmapped_figures(
    warehouse: Warehouse, fact: Fact, keys: Sequence[str]
) -> DataFrame:
    """Count, per key, the staged rows that reports omit because they match no current dimension row."""
    roles = [role for role in fact.roles if role.key in keys]
    id_columns = [F.col(role.staged_id).alias(role.key) for role in roles]
    business_keys = {
        role.key: _read_current_rows(warehouse, role.dimension).select(
            role.dimension.spec.business_key
        )
        for role in roles
    }
    counts = dangling_counts(
        warehouse.read(fact.staging).select(*id_columns), business_keys
    )
    return counts.withColumn("status", _check_status(F.col("dangling") > 0))


def member_figures(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return a dimension's duplicate count, null percentage and row count difference from staging.

    The difference is reported with both a strict and a tolerant status. Members deleted from the
    source remain current in the dimension, so they count towards it.
    """
    dimension_df = warehouse.read(dimension.table)
    staged_df = warehouse.read(dimension.staging)
    count_diff = F.abs(F.col("staged") - F.col("gold_current"))
    metrics = {
        "duplicates": (
            F.col("duplicate_keys"),
            _check_status(F.col("duplicate_keys") > 0),
        ),
        "null_percent": (F.col("null_pct"), _check_status(F.col("failed"))),
        "strict_gap": (count_diff, F.col("strict_status")),
        "tolerant_gap": (count_diff, F.col("tolerant_status")),
    }
    metric_structs = [
        F.struct(
            F.lit(name).alias("figure"), value.alias("value"), status.alias("status")
        )
        for name, (value, status) in metrics.items()
    ]
    profile_df = profile_dimension(dimension_df, dimension.spec.business_key, staged_df)
    return profile_df.select(F.inline(F.array(*metric_structs)))


def ledger_figures(warehouse: Warehouse) -> DataFrame:
    """Count the failed load attempts in the ledger, regardless of age."""
    error_count = F.count_if(F.col("status") == ERROR)
    return warehouse.read(model.LEDGER).agg(
        F.lit("errors"), error_count, _check_status(error_count > 0)
    )


def _count_orphans(warehouse: Warehouse, fact: Fact, keys: Sequence[str]) -> DataFrame:
    parent_keys = {
        role.key: _read_current_rows(warehouse, role.dimension).select(
            role.dimension.spec.surrogate_key
        )
        for role in fact.roles
        if role.key in keys
    }
    if "datekey" in keys:
        parent_keys["datekey"] = warehouse.read(model.DATE_DIMENSION).select("datekey")
    return dangling_counts(warehouse.read(fact.table), parent_keys).toDF(
        "key_column", "orphans"
    )


def _read_current_rows(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    return open_rows(warehouse.read(dimension.table))


def _check_status(failure_condition: Column) -> Column:
    return F.when(failure_condition, FAIL).otherwise(PASS)
