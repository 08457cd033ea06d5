"""Informational reports on a warehouse and its source: inventory, constraints and profiling."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.columns import (
    LOADED_AT,
    with_label_columns,
    combine_summaries,
    union_all,
)
from starmart.operators.constraints import TableConstraints, count_violations
from starmart.operators.dimensions import open_rows
from starmart.operators.quality import dangling_counts, profile_key
from starmart.plans import ledger, model
from starmart.plans.checks import run_gate
from starmart.plans.measurements import layer_counts
from starmart.plans.model import Dimension, Fact
from starmart.session import map_concurrently, create_literal_df, run_concurrently
from starmart.sources import Source
from starmart.sources.json_reports import save_report
from starmart.sources.sidecar import schema_to_sidecar
from starmart.sources.warehouse import LAYERS, Table, Warehouse

log = logging.getLogger(__name__)

# Source tables that record business events; all others describe entities.
EVENT_TABLES = ("invoices", "invoicelines", "customertransactions")

# Display labels for profiled source tables. Unlisted tables default to their capitalised name.
TABLE_LABELS = {
    "people": "Employees and contacts",
    "stockitems": "Products / stock items",
    "stateprovinces": "State provinces",
    "invoices": "Customer invoices",
    "invoicelines": "Invoice lines",
    "customertransactions": "Customer transactions",
}

# Maximum string lengths, in code points, that relational consumers of the dimensions accept.
MAX_NAME_LENGTH = 255
MAX_TERRITORY_LENGTH = 50

_PROFILE_SCHEMA = """
    table_name string, label string, kind string, row_count bigint, column_count int,
    pk_column string, pk_null_count bigint, pk_distinct_count bigint, pk_uniqueness_pct double,
    columns array<struct<column_name: string, data_type: string, is_nullable: string>>,
    error string
"""


def profile_source(
    spark: SparkSession,
    source: Source,
    table_names: Iterable[str],
    labels: Mapping[str, str] = TABLE_LABELS,
) -> DataFrame:
    """Return one row per table with its row count, schema and the uniqueness of its first column.

    If profiling a table fails, the message is stored in ``error`` and the other tables continue.
    """

    def profile_table(name: str) -> dict:
        profile = {
            "table_name": name,
            "label": labels.get(name, name.capitalize()),
            "kind": "event" if name in EVENT_TABLES else "object",
        }
        try:
            df = source.read(name)
            primary_key = (
                model.SOURCE_TABLES[name].key if name in model.SOURCE_TABLES else ()
            )
            profile["columns"] = schema_to_sidecar(df.schema, primary_key)
            profile.update(column_count=len(df.columns), pk_column=df.columns[0])
            profile.update(profile_key(df, df.columns[0]).first().asDict())
        except Exception as error:
            log.warning("Could not profile %s: %s", name, error)
            profile["error"] = str(error)
        return profile

    return create_literal_df(
        spark, map_concurrently(spark, profile_table, table_names), _PROFILE_SCHEMA
    )


def catalog_inventory(spark: SparkSession, prefix: str = "") -> DataFrame:
    """List the catalog tables in all three layers with their column and row counts."""
    tables = {
        (layer, row.tableName): spark.table(f"`{prefix}{layer}`.`{row.tableName}`")
        for layer in LAYERS
        for row in spark.sql(f"SHOW TABLES IN `{prefix}{layer}`").collect()
        if not row.isTemporary
    }
    schema = "layer string, table_name string, column_count int, row_count bigint"
    count_dfs = [
        with_label_columns(
            df.selectExpr(
                f"{len(df.columns)} AS column_count", "count(*) AS row_count"
            ),
            layer=layer,
            table_name=name,
        )
        for (layer, name), df in tables.items()
    ]
    return union_all([create_literal_df(spark, [], schema), *count_dfs])


def _staging_rules(table: Table) -> TableConstraints:
    key = table.schema.names[0]
    return TableConstraints(str(table), primary_key=[key], not_null=[key, LOADED_AT])


def _dimension_rules(dimension: Dimension) -> TableConstraints:
    spec = dimension.spec
    string_columns = [
        field.name for field in dimension.table.schema if field.dataType == model.TEXT
    ]
    return TableConstraints(
        str(dimension.table),
        primary_key=[spec.surrogate_key],
        not_null=[spec.surrogate_key, "version", "date_from", spec.business_key],
        max_lengths={
            name: MAX_TERRITORY_LENGTH if name == "salesterritory" else MAX_NAME_LENGTH
            for name in string_columns
        },
        one_open_row=[spec.business_key],
    )


def _fact_rules(fact: Fact) -> TableConstraints:
    dimension_references = {
        role.key: (str(role.dimension.table), role.dimension.spec.surrogate_key)
        for role in fact.roles
    }
    return TableConstraints(
        str(fact.table),
        primary_key=[fact.key],
        not_null=[fact.key],
        foreign_keys={
            "datekey": (str(model.DATE_DIMENSION), "datekey"),
            **dimension_references,
        },
    )


WAREHOUSE_RULES = (
    TableConstraints(
        str(model.LEDGER), not_null=["table_name", "strategy", "loaded_at", "status"]
    ),
    *map(_staging_rules, model.SILVER_TABLES),
    TableConstraints(
        str(model.DATE_DIMENSION), primary_key=["datekey"], not_null=["datekey"]
    ),
    *map(_dimension_rules, model.DIMENSIONS),
    *map(_fact_rules, model.FACTS),
)


def declared_constraints(spark: SparkSession) -> DataFrame:
    """Return the ``rule`` and ``subject`` of every constraint declared for the warehouse."""
    constraints = [
        rule for table_rules in WAREHOUSE_RULES for rule in table_rules.declared()
    ]
    return create_literal_df(spark, constraints, "rule string, subject string")


def find_constraint_violations(warehouse: Warehouse) -> DataFrame:
    """Count the violations of every declared constraint in the stored tables."""
    tables_by_name = {str(table): table for table in model.ALL_TABLES}
    return count_violations(
        WAREHOUSE_RULES, lambda name: warehouse.read(tables_by_name[name])
    )


def count_staging_orphans(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return a single-row count of the staged sales that reference a customer missing from staging."""
    counts = dangling_counts(sales, {"customerid": customers.select("customerid")})
    return counts.select(F.col("dangling").alias("orphan_sales_customers"))


def verify(warehouse: Warehouse) -> DataFrame:
    """Save the post-load reports for operators and return the key metrics as a single row.

    Writes ``recent_loads``, ``layer_counts``, ``constraints`` and the quality gate's report. The
    gate's result is returned in ``gate_passed``; failed checks do not fail this job.
    """
    spark = warehouse.spark

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return save_report(df, warehouse.report_path(name))

    recent_loads, row_counts, _, gate_result = run_concurrently(
        spark,
        lambda: write_report(
            "recent_loads", ledger.get_latest_entries(warehouse.read(model.LEDGER))
        ),
        lambda: write_report("layer_counts", layer_counts(warehouse)),
        lambda: write_report("constraints", declared_constraints(spark).coalesce(1)),
        lambda: run_gate(warehouse),
    )
    tables_by_metric = {
        "staged_sales": model.STG_SALES,
        "fact_sales": model.SALES_FACT.table,
        "staged_invoices": model.STG_INVOICES,
        "fact_invoices": model.INVOICE_FACT.table,
        "staged_customers": model.STG_CUSTOMERS,
    }
    metrics_df = combine_summaries(
        recent_loads.agg(
            F.max("loaded_at").alias("last_load"),
            F.count_if(F.col("status") == ledger.ERROR).alias("recent_errors"),
        ),
        row_counts.agg(
            *[
                F.max(
                    F.when(F.col("table_name") == table.name, F.col("row_count"))
                ).alias(name)
                for name, table in tables_by_metric.items()
            ]
        ),
        open_rows(warehouse.read(model.CUSTOMER.table)).agg(
            F.count("*").alias("current_customers")
        ),
        count_staging_orphans(
            warehouse.read(model.STG_SALES), warehouse.read(model.STG_CUSTOMERS)
        ),
    )
    return metrics_df.withColumn("gate_passed", F.lit(gate_result.passed))
