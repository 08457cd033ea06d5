"""Jobs that stage the latest source records, for a single table or the whole silver layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import DEFAULT_RUN_AT, open_target_warehouse
from starmart.operators.columns import with_label_columns, union_all
from starmart.plans import model, staging
from starmart.plans.silver import (
    get_input_tables,
    rebuild_silver,
    stage,
    stage_with_audit,
)
from starmart.plans.state import ArchiveState, deduplicate_invoice_lines
from starmart.sources.archive import ExtractArchive
from starmart.sources.warehouse import Table

# For each staging table, the column whose null count best indicates missing source data.
NULL_CHECK_COLUMNS = {
    model.STG_EMPLOYEES: "fullname",
    model.STG_CUSTOMERS: "category",
    model.STG_LOCATIONS: "country",
    model.STG_PRODUCTS: "brand",
    model.STG_DELIVERY_METHODS: "deliverymethodname",
    model.STG_PAYMENT_METHODS: "paymentmethodname",
    model.STG_TRANSACTION_TYPES: "transactiontypename",
    model.STG_SALES: "deliverycityid",
    model.STG_INVOICES: "invoiceamount",
}


def silver_rebuild(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Rebuild all staging tables and return each one's row count and check-column null count."""
    warehouse = open_target_warehouse(spark, target)
    rebuild_silver(
        warehouse, open_archive_state(spark, folder, *model.SILVER_TABLES), run_at
    )
    return union_all(
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(column).isNull()).alias("missing"),
        )
        for table, column in NULL_CHECK_COLUMNS.items()
    )


def stg_employees(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Stage all people with cleaned names and audit columns (run time, source snapshot)."""
    state = open_archive_state(spark, folder, model.STG_EMPLOYEES)
    return stage_with_audit(state, model.STG_EMPLOYEES, run_at)


def stg_customers(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Stage customers with their category name and audit columns (run time, source snapshot)."""
    state = open_archive_state(spark, folder, model.STG_CUSTOMERS)
    return stage_with_audit(state, model.STG_CUSTOMERS, run_at)


def stg_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Stage cities, denormalized with their state, country and sales territory."""
    return _build_staging_table(spark, folder, model.STG_LOCATIONS)


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Stage stock items with a cleaned name and brand."""
    return _build_staging_table(spark, folder, model.STG_PRODUCTS)


def stg_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Stage delivery methods, payment methods and transaction types with cleaned names."""
    lookups_df = ExtractArchive(spark, folder).read("lookups")
    return union_all(
        with_label_columns(
            staging.stage_list(lookups_df, name).toDF("lookupid", "lookupname"),
            listname=name,
        )
        for name in ("deliverymethods", "paymentmethods", "transactiontypes")
    )


def stg_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stage invoice lines with their invoice fields and the customer's delivery city."""
    return _build_staging_table(spark, folder, model.STG_SALES)


def stg_fact_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Stage invoices with their delivery city, amount, payment delay and outstanding balance."""
    return _build_staging_table(spark, folder, model.STG_INVOICES)


def invoice_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Sum line prices per invoice ID, including orphaned lines with no matching invoice."""
    lines_df = ExtractArchive(spark, folder).read("invoicelines")
    return staging.aggregate_invoice_amounts(deduplicate_invoice_lines(lines_df))


def transaction_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the latest customer transactions into one settlement row per invoice."""
    return staging.aggregate_settlements(
        ExtractArchive(spark, folder).read("customertransactions")
    )


def open_archive_state(
    spark: SparkSession, folder: str, *tables: Table
) -> ArchiveState:
    """Return the archive's current state, prefetching the inputs of the given staging tables."""
    return ArchiveState(
        ExtractArchive(spark, folder).prefetch(*get_input_tables(*tables))
    )


def _build_staging_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return stage(open_archive_state(spark, folder, table), table)
