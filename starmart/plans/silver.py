"""Rebuild the silver layer: nine cleaned staging tables without history."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.operators.columns import LOADED_AT
from starmart.plans import model, staging
from starmart.plans.state import CurrentState
from starmart.session import map_concurrently, shuffles_sized_for
from starmart.sources import Source
from starmart.sources.archive import RUN_AT, ExtractArchive
from starmart.sources.warehouse import Table, Warehouse

SOURCE_SNAPSHOT = "_source_snapshot"

# The mart can be built without these source tables; every other staging input is required.
OPTIONAL_INPUTS = ("customertransactions",)


@dataclass(frozen=True)
class StagingSpec:
    """A staging transform and its source tables. The first input is the driving table."""

    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]


def _lookup_staging_spec(listname: str) -> StagingSpec:
    return StagingSpec(partial(staging.stage_list, listname=listname), ("lookups",))


STAGING_SPECS = {
    model.STG_EMPLOYEES: StagingSpec(staging.stage_employees, ("people",)),
    model.STG_CUSTOMERS: StagingSpec(staging.stage_customers, ("customers", "lookups")),
    model.STG_LOCATIONS: StagingSpec(
        staging.stage_locations, ("cities", "stateprovinces", "countries")
    ),
    model.STG_PRODUCTS: StagingSpec(staging.stage_products, ("stockitems",)),
    model.STG_DELIVERY_METHODS: _lookup_staging_spec("deliverymethods"),
    model.STG_PAYMENT_METHODS: _lookup_staging_spec("paymentmethods"),
    model.STG_TRANSACTION_TYPES: _lookup_staging_spec("transactiontypes"),
    model.STG_SALES: StagingSpec(
        staging.stage_sales, ("invoicelines", "invoices", "customers")
    ),
    model.STG_INVOICES: StagingSpec(
        staging.stage_invoices,
        ("invoices", "invoicelines", "customers", "customertransactions"),
    ),
    model.STG_PAYMENTS: StagingSpec(staging.stage_payments, ("customertransactions",)),
}


def get_input_tables(*tables: Table) -> list[str]:
    """Return the names of the source tables that the given staging tables depend on."""
    return sorted({name for table in tables for name in STAGING_SPECS[table].inputs})


def stage(state: Source, table: Table) -> DataFrame:
    """Build the rows of a staging table, without audit columns."""
    spec = STAGING_SPECS[table]
    inputs = [
        None if name in OPTIONAL_INPUTS and not state.has(name) else state.read(name)
        for name in spec.inputs
    ]
    return spec.transform(*inputs)


def stage_with_audit(state: CurrentState, table: Table, run_at: datetime) -> DataFrame:
    """Build the rows of a staging table with its audit columns: load time and source snapshot."""
    df = stage(state, table).withColumn(LOADED_AT, time_literal(run_at))
    if SOURCE_SNAPSHOT in table.schema.names:
        snapshot_id = state.snapshot_id(STAGING_SPECS[table].inputs[0])
        return df.withColumn(SOURCE_SNAPSHOT, F.lit(snapshot_id).cast("bigint"))
    return df


def stage_all_runs(archive: ExtractArchive, table: Table) -> DataFrame:
    """Return the union of the rows each archived run would have staged, tagged with ``run_at``."""
    spec = STAGING_SPECS[table]
    run_times = archive.run_times(*spec.inputs)
    inputs = [archive.read_at_runs(name, run_times) for name in spec.inputs]
    return spec.transform(*inputs, per=[RUN_AT])


def rebuild_silver(
    warehouse: Warehouse,
    state: CurrentState,
    run_at: datetime,
    tables: Iterable[Table] = model.SILVER_TABLES,
) -> None:
    """Overwrite the staging tables with rows built from the current state."""
    tables = list(tables)
    input_bytes = sum(
        state.size_in_bytes(name)
        for name in get_input_tables(*tables)
        if state.has(name)
    )
    with shuffles_sized_for(warehouse.spark, input_bytes):
        map_concurrently(
            warehouse.spark,
            lambda table: warehouse.replace(
                table, stage_with_audit(state, table, run_at)
            ),
            tables,
        )
