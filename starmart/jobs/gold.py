"""Jobs that load part of the gold layer: the date dimension, SCD2 dimensions or a fact table."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import DEFAULT_RUN_AT, open_target_warehouse
from starmart.operators.dimensions import summarize_merge_activity, with_business_id
from starmart.operators.joins import join_many_to_one
from starmart.operators.ordering import number_distinct_ids
from starmart.plans import model, payments
from starmart.plans.gold import load_calendar, load_dimensions, load_fact_from_source
from starmart.plans.model import Dimension, Fact, DimensionRole
from starmart.plans.refresh import restore_dimensions
from starmart.plans.silver import get_input_tables, stage
from starmart.plans.staging import INVOICE_MEASURES, LINE_MEASURES
from starmart.plans.state import ArchiveState
from starmart.sources.archive import ARRIVED_AT, ExtractArchive
from starmart.sources.warehouse import Warehouse


def dim_date(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load and return the date dimension, covering the full calendar years that have invoices."""
    warehouse = open_target_warehouse(spark, target)
    load_calendar(warehouse, ExtractArchive(spark, folder).read("invoices"))
    return warehouse.read(model.DATE_DIMENSION)


def gold_dimension_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge every archived run into all six dimensions and report changes per run and dimension."""
    warehouse = open_target_warehouse(spark, target)
    run_times = _merge_archived_runs(
        ExtractArchive(spark, folder), warehouse, model.DIMENSIONS
    )
    dimension_dfs = {
        dimension.table.name: warehouse.read(dimension.table)
        for dimension in model.DIMENSIONS
    }
    return summarize_merge_activity(dimension_dfs, run_times)


def dim_customer_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge every archived run into the customer dimension, and return all its versions."""
    return _load_dimension_history(spark, folder, target, model.CUSTOMER)


def dim_location_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge every archived run into the location dimension, and return all its versions.

    A change to a state or country creates a new version of each of its cities.
    """
    return _load_dimension_history(spark, folder, target, model.LOCATION)


def _load_dimension_history(
    spark: SparkSession, folder: str, target: str | None, dimension: Dimension
) -> DataFrame:
    warehouse = open_target_warehouse(spark, target)
    _merge_archived_runs(ExtractArchive(spark, folder), warehouse, [dimension])
    return warehouse.read(dimension.table).select(*dimension.spec.history_columns)


def _merge_archived_runs(
    archive: ExtractArchive, warehouse: Warehouse, dimensions: Sequence[Dimension]
) -> list[datetime]:
    run_times = archive.run_times(
        *get_input_tables(*[dimension.staging for dimension in dimensions])
    )
    for run_at in run_times:
        load_dimensions(
            warehouse, partial(stage, archive.as_of(run_at)), run_at, dimensions
        )
    for dimension in dimensions:
        warehouse.create(dimension.table)
    return run_times


def gold_fact_sales_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load the sales fact and return it with the business key for each surrogate key."""
    ids = {
        model.SALESPERSON_ROLE: "personid",
        model.CUSTOMER_ROLE: "customerid",
        model.PRODUCT_ROLE: "stockitemid",
        model.LOCATION_ROLE: "locationid",
    }
    warehouse = _load_fact_with_dimensions(spark, folder, target, model.SALES_FACT)
    lines = warehouse.read(model.SALES_FACT.table)
    line_level_ids = {model.PRODUCT_ROLE: ids[model.PRODUCT_ROLE]}
    invoice_level_ids = {
        role: name for role, name in ids.items() if role not in line_level_ids
    }
    # Invoice-level keys are the same on every line of an invoice, so resolve them once per invoice.
    invoice_level_keys = [role.key for role in invoice_level_ids]
    invoices = _resolve_business_ids(
        warehouse,
        lines.select("invoiceid", *invoice_level_keys).distinct(),
        invoice_level_ids,
    )
    resolved_df = join_many_to_one(
        _resolve_business_ids(warehouse, lines, line_level_ids),
        invoices.drop(*invoice_level_keys),
        "invoiceid",
    )
    key_columns = [role.key for role in ids]
    return resolved_df.select(
        "saleskey", "invoiceid", "datekey", *key_columns, *ids.values(), *LINE_MEASURES
    )


def gold_fact_invoices_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load the invoice fact and return it with business keys in place of its surrogate keys."""
    ids = {
        model.SALESPERSON_ROLE: "personid",
        model.ACCOUNTS_PERSON_ROLE: "accountspersonid",
        model.CUSTOMER_ROLE: "customerid",
        model.LOCATION_ROLE: "locationid",
        model.DELIVERY_METHOD_ROLE: "deliverymethodid",
    }
    warehouse = _load_fact_with_dimensions(spark, folder, target, model.INVOICE_FACT)
    resolved_df = _resolve_business_ids(
        warehouse, warehouse.read(model.INVOICE_FACT.table), ids
    )
    return resolved_df.select("invoiceid", "datekey", *ids.values(), *INVOICE_MEASURES)


def gold_fact_payments_load(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Load the payments fact and return it with business keys and names from its dimensions."""
    warehouse = open_target_warehouse(spark, target)
    archive = ExtractArchive(spark, folder).prefetch(*payments.INPUT_TABLES)
    restore_dimensions(archive, warehouse, [model.CUSTOMER, model.PAYMENT_METHOD])
    payments.load_payments(warehouse, ArchiveState(archive), run_at)

    fact_df = warehouse.read(model.PAYMENT_FACT.table)
    resolved_df = _resolve_business_ids(
        warehouse, fact_df, {model.CUSTOMER_ROLE: "customerid"}
    )
    label_columns = {
        model.PAYMENT_METHOD_ROLE: "payment_method",
        model.TRANSACTION_TYPE_ROLE: "transaction_type",
    }
    for role, name in label_columns.items():
        label = F.col(*role.dimension.spec.attributes).alias(name)
        dimension_df = warehouse.read(role.dimension.table).select(
            role.key, role.staged_id, label
        )
        resolved_df = join_many_to_one(resolved_df, dimension_df, role.key)
    id_columns = [role.staged_id for role in model.PAYMENT_FACT.roles]
    return resolved_df.select(
        *fact_df.drop("amount").columns, *id_columns, *label_columns.values(), "amount"
    )


def _load_fact_with_dimensions(
    spark: SparkSession, folder: str, target: str | None, fact: Fact
) -> Warehouse:
    """Load a fact's dimensions with their history, then load the fact."""
    warehouse = open_target_warehouse(spark, target)
    dimensions = {role.dimension for role in fact.roles}
    input_tables = get_input_tables(
        fact.staging, *[dimension.staging for dimension in dimensions]
    )
    archive = ExtractArchive(spark, folder).prefetch(*input_tables)
    restore_dimensions(archive, warehouse, dimensions)
    load_fact_from_source(warehouse, ArchiveState(archive), fact)
    return warehouse


def _resolve_business_ids(
    warehouse: Warehouse, rows: DataFrame, ids: Mapping[DimensionRole, str]
) -> DataFrame:
    """Add the business key columns named in ``ids`` to ``rows``, looked up by surrogate key."""
    for role, name in ids.items():
        dimension_df = warehouse.read(role.dimension.table)
        rows = with_business_id(rows, dimension_df, role.dimension.spec, role.key, name)
    return rows


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign gapless sequential surrogate keys to invoice lines, batched by arrival year.

    Each batch continues the previous batch's sequence, so a single sort assigns all keys.
    """
    lines = ExtractArchive(spark, folder).read("invoicelines")
    batched_lines = lines.withColumn("batch_year", F.year(ARRIVED_AT))
    return number_distinct_ids(
        batched_lines, "batch_year", "invoicelineid", "serial_key"
    )
