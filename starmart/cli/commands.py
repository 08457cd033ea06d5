"""CLI command handlers. Each returns True if all of its loads and checks succeeded."""

import argparse
import inspect
import os
from collections.abc import Callable
from datetime import UTC, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs import (
    audits,
    changes,
    extracts,
    gold,
    loads,
    receivables,
    refreshes,
    revenue,
    staging,
)
from starmart.jobs import checks as check_jobs
from starmart.operators.csv_files import profile_files
from starmart.plans import (
    branch_files,
    checks,
    deliveries,
    extract,
    inspection,
    ledger,
    measurements,
    model,
    publish,
    refresh,
    repair,
)
from starmart.plans.silver import STAGING_SPECS
from starmart.reports import customers, dashboard, finance, operations, sales
from starmart.reports.filters import Filters
from starmart.sources import Source
from starmart.sources.archive import ExtractArchive
from starmart.sources.database import Database
from starmart.sources.json_reports import read_report, save_report
from starmart.sources.landing import LandingFolder, read_landed_files
from starmart.sources.warehouse import Warehouse
from starmart.streaming.batches import FileFeed
from starmart.streaming.loads import stream_to_bronze, stream_to_dimension
from starmart.streaming.revenue import (
    INVOICE_SCHEMA,
    LINE_SCHEMA,
    stream_monthly_revenue,
)

Arguments = argparse.Namespace

# Read credentials from environment variables to keep them out of process lists and shell history.
CREDENTIAL_VARIABLES = {
    "user": "STARMART_JDBC_USER",
    "password": "STARMART_JDBC_PASSWORD",
}

MAX_DISPLAY_ROWS = 200


def _find_functions_by_signature(
    leading_params: tuple[str, ...], *modules: ModuleType
) -> dict[str, Callable]:
    """Find public functions defined in ``modules`` that take ``leading_params`` and return a DataFrame."""
    functions_by_name = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            params_match = (
                tuple(signature.parameters)[: len(leading_params)] == leading_params
            )
            if (
                is_public_definition
                and params_match
                and signature.return_annotation is DataFrame
            ):
                functions_by_name[name] = function
    return dict(sorted(functions_by_name.items()))


REPORTS = _find_functions_by_signature(
    ("spark", "location", "filters"), customers, dashboard, finance, operations, sales
)
JOBS = _find_functions_by_signature(
    ("spark", "folder"),
    *(
        audits,
        changes,
        check_jobs,
        extracts,
        gold,
        loads,
        receivables,
        refreshes,
        revenue,
        staging,
    ),
)
DIMENSIONS = {dimension.table.name: dimension for dimension in model.DIMENSIONS}
STREAMED_TABLES = [
    *model.INCREMENTAL_TABLES,
    *[
        name
        for name, dimension in DIMENSIONS.items()
        if len(STAGING_SPECS[dimension.staging].inputs) == 1
    ],
]


def run_setup(spark: SparkSession, arguments: Arguments) -> bool:
    """Create the ledger and gold tables, and enable catalog registration for all tables."""
    warehouse = Warehouse(spark, arguments.warehouse)
    refresh.initialize_warehouse(warehouse)
    warehouse.register(arguments.catalog_prefix)
    _show(
        inspection.catalog_inventory(spark, arguments.catalog_prefix).sort(
            "layer", "table_name"
        )
    )
    return True


def run_extract(spark: SparkSession, arguments: Arguments) -> bool:
    """Extract the snapshot tables and new invoices to a landing folder."""
    source = _source(spark, arguments)
    landing = LandingFolder(spark, arguments.to)
    watermark = arguments.watermark
    if arguments.watermark_from:
        watermark = ledger.read_invoice_position(
            Warehouse(spark, arguments.watermark_from)
        ).watermark
    statuses = extract.land_snapshots(source, landing)
    extract.land_increment(source, landing, watermark, arguments.lookback_days)
    return ledger.ERROR not in statuses.values()


def run_refresh(spark: SparkSession, arguments: Arguments) -> bool:
    """Load bronze, silver and gold from a source, then run the quality gate."""
    warehouse = Warehouse(spark, arguments.warehouse)
    source = _source(spark, arguments)
    options = arguments.lookback_days, arguments.incremental, arguments.despite_errors
    return refresh.refresh(source, warehouse, arguments.run_at, *options).succeeded


def run_restore(spark: SparkSession, arguments: Arguments) -> bool:
    """Fill an empty warehouse with the whole history of an extract archive."""
    archive = ExtractArchive(spark, arguments.archive)
    refresh.restore(archive, Warehouse(spark, arguments.warehouse), arguments.run_at)
    return True


def run_repair(spark: SparkSession, arguments: Arguments) -> bool:
    """Truncate the invoice and invoice line tables in all layers and reload them from a source."""
    warehouse = Warehouse(spark, arguments.warehouse)
    _show(
        repair.repair_double_load(
            warehouse, _source(spark, arguments), arguments.run_at
        )
    )
    return True


def run_gate(spark: SparkSession, arguments: Arguments) -> bool:
    """Run the quality gate."""
    return _run_check(
        Warehouse(spark, arguments.warehouse), checks.run_gate, checks.GATE_REPORT
    )


def run_validate(spark: SparkSession, arguments: Arguments) -> bool:
    """Run the full validation of all layers and the ledger."""
    return _run_check(
        Warehouse(spark, arguments.warehouse), checks.validate, checks.VALIDATION_REPORT
    )


def _run_check(
    warehouse: Warehouse,
    check_fn: Callable[..., checks.QualityReport],
    report_name: str,
) -> bool:
    passed = check_fn(warehouse).passed
    _show(
        read_report(warehouse.spark, warehouse.report_path(report_name)).drop("passed")
    )
    return passed


def run_constraints(spark: SparkSession, arguments: Arguments) -> bool:
    """Count violations of all declared constraints and integrity errors in all version histories."""
    warehouse = Warehouse(spark, arguments.warehouse)
    passed = True
    reports = {
        "violations": inspection.find_constraint_violations(warehouse),
        "history_faults": measurements.history_report(warehouse),
    }
    for name, report_df in reports.items():
        failures_df = save_report(report_df, warehouse.report_path(name)).where(
            "failed"
        )
        _show(failures_df)
        passed &= failures_df.isEmpty()
    return passed


def run_verify(spark: SparkSession, arguments: Arguments) -> bool:
    """Save and summarise post-load diagnostics. Findings do not fail the command."""
    _show(inspection.verify(Warehouse(spark, arguments.warehouse)))
    return True


def run_superseded(spark: SparkSession, arguments: Arguments) -> bool:
    """List the directories of superseded table versions for retention cleanup."""
    for path in Warehouse(spark, arguments.warehouse).superseded():
        print(path)
    return True


def run_profile(spark: SparkSession, arguments: Arguments) -> bool:
    """Profile source tables and save the profile as JSON."""
    table_names = arguments.tables
    if not table_names and arguments.jdbc_url:
        table_names = _create_database(spark, arguments).table_names()
    source = _source(spark, arguments)
    default_names = [
        name
        for table in model.SOURCE_TABLES
        for name in deliveries.expected_extract_names(source, table)
    ]
    profile_df = inspection.profile_source(spark, source, table_names or default_names)
    _show(save_report(profile_df, arguments.to).drop("columns"))
    return True


def run_dashboard(spark: SparkSession, arguments: Arguments) -> bool:
    """Save the datasets for all dashboard pages under the warehouse's reports folder."""
    dashboard.refresh_pages(Warehouse(spark, arguments.warehouse), _filters(arguments))
    return True


def run_report(spark: SparkSession, arguments: Arguments) -> bool:
    """Show a report, or save all its rows as JSON."""
    report_fn = REPORTS[arguments.name]
    kwargs = _get_optional_kwarg(report_fn, "n", arguments.top, "--top")
    report_df = report_fn(spark, arguments.location, _filters(arguments), **kwargs)
    if arguments.to:
        save_report(report_df, arguments.to)
    else:
        _show(report_df)
    return True


def run_job(spark: SparkSession, arguments: Arguments) -> bool:
    """Run a built-in job on an extract archive, and show its result or save it as Parquet."""
    job_fn = JOBS[arguments.name]
    kwargs = _get_optional_kwarg(job_fn, "target", arguments.target, "--target")
    kwargs |= _get_optional_kwarg(job_fn, "run_at", arguments.run_at, "--run-at")
    if "run_at" in inspect.signature(job_fn).parameters:
        kwargs.setdefault("run_at", datetime.now(UTC).replace(tzinfo=None))
    result_df = job_fn(spark, arguments.archive, **kwargs)
    if arguments.to:
        result_df.write.parquet(arguments.to)
    else:
        _show(result_df)
    return True


def run_branch_files(spark: SparkSession, arguments: Arguments) -> bool:
    """Load valid invoice and invoice line files from branch drop folders, and profile all files."""
    warehouse = Warehouse(spark, arguments.warehouse)
    files_df = read_landed_files(spark, arguments.folders)
    results_df = branch_files.load_files(warehouse, files_df)
    save_report(profile_files(files_df), warehouse.report_path("landing_profile"))
    _show(results_df.groupBy("table_name", "status").sum("rows_total", "rows_inserted"))
    return results_df.where(results_df.status == ledger.ERROR).isEmpty()


def run_publish(spark: SparkSession, arguments: Arguments) -> bool:
    """Sync dimensions from the warehouse to a relational database."""
    warehouse = Warehouse(spark, arguments.warehouse)
    database = _create_database(spark, arguments)
    for dimension in map(DIMENSIONS.get, arguments.dimensions):
        publish.create_dimension_table(database, dimension, arguments.text_type)
        publish.publish_versions(database, dimension, warehouse.read(dimension.table))
    return True


def run_stream(spark: SparkSession, arguments: Arguments) -> bool:
    """Stream incoming Parquet files into a bronze table or a dimension."""
    warehouse = Warehouse(spark, arguments.warehouse)
    table_name = arguments.table
    source = FileFeed(arguments.folder, arguments.schema)
    if table_name in DIMENSIONS:
        query = stream_to_dimension(
            warehouse, source, DIMENSIONS[table_name], arguments.every
        )
    else:
        query = stream_to_bronze(
            warehouse, source, model.INCREMENTAL_TABLES[table_name], arguments.every
        )
    query.awaitTermination()
    return True


def run_stream_revenue(spark: SparkSession, arguments: Arguments) -> bool:
    """Update monthly revenue and profit as invoice and invoice line files arrive."""
    warehouse = Warehouse(spark, arguments.warehouse)
    sources = FileFeed(arguments.invoices, INVOICE_SCHEMA), FileFeed(
        arguments.lines, LINE_SCHEMA
    )
    stream_monthly_revenue(warehouse, *sources, arguments.every).awaitTermination()
    return True


def _get_optional_kwarg(
    function: Callable, param_name: str, value: object, cli_flag: str
) -> dict:
    """Return the kwarg for a CLI option, or ``{}`` if unset. Exit if ``function`` does not accept it."""
    if value is None:
        return {}
    if param_name not in inspect.signature(function).parameters:
        raise SystemExit(f"{function.__name__} takes no {cli_flag}")
    return {param_name: value}


def _source(spark: SparkSession, arguments: Arguments) -> Source:
    if arguments.archive:
        return ExtractArchive(spark, arguments.archive).as_of(arguments.run_at)
    if arguments.landing:
        return LandingFolder(spark, arguments.landing)
    return _create_database(spark, arguments)


def _create_database(spark: SparkSession, arguments: Arguments) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    return Database(spark, arguments.jdbc_url, credentials, arguments.connections)


def _filters(arguments: Arguments) -> Filters:
    years = tuple(arguments.years) if arguments.years else None
    return Filters(
        years, arguments.category, arguments.territory, arguments.delivery_method
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)
