"""Data quality jobs for the source archive, its load ledger, and a warehouse restored from it."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import DEFAULT_RUN_AT, open_target_warehouse
from starmart.operators.columns import with_label_columns, union_all
from starmart.operators.constraints import TableConstraints, count_violations
from starmart.operators.quality import (
    FAIL,
    PASS,
    dangling_counts,
    dangling_values,
    check_null_rates,
    reconcile_counts,
)
from starmart.plans import checks, inspection, ledger, measurements, model, staging
from starmart.plans.inspection import MAX_NAME_LENGTH
from starmart.plans.refresh import (
    ARCHIVED_LEDGER,
    restore,
    restore_dimensions,
    restore_mart,
)
from starmart.plans.silver import get_input_tables, stage
from starmart.plans.state import ArchiveState
from starmart.session import map_concurrently
from starmart.sources.archive import ExtractArchive
from starmart.sources.json_reports import read_report

# Maps each dimension to its source table or lookup list and its business key column.
DIMENSION_ID_SOURCES = {
    model.EMPLOYEE: ("people", "personid"),
    model.CUSTOMER: ("customers", "customerid"),
    model.LOCATION: ("cities", "cityid"),
    model.PRODUCT: ("stockitems", "stockitemid"),
    model.DELIVERY_METHOD: ("deliverymethods", "deliverymethodid"),
    model.PAYMENT_METHOD: ("paymentmethods", "paymentmethodid"),
}

# Source columns that supply the business keys of dimensions and facts.
ID_COLUMNS = {
    "people": ["personid"],
    "customers": ["customerid"],
    "cities": ["cityid"],
    "stockitems": ["stockitemid"],
    "lookups": ["lookupid"],
    "invoices": [
        "customerid",
        "salespersonpersonid",
        "accountspersonid",
        "deliverymethodid",
    ],
    "invoicelines": ["invoiceid", "stockitemid"],
}

SOURCE_RULES = (
    TableConstraints(
        "invoices",
        primary_key=["invoiceid"],
        not_null=["invoiceid"],
        foreign_keys={
            "customerid": DIMENSION_ID_SOURCES[model.CUSTOMER],
            "salespersonpersonid": DIMENSION_ID_SOURCES[model.EMPLOYEE],
            "accountspersonid": DIMENSION_ID_SOURCES[model.EMPLOYEE],
            "deliverymethodid": DIMENSION_ID_SOURCES[model.DELIVERY_METHOD],
        },
    ),
    TableConstraints(
        "invoicelines",
        primary_key=["invoicelineid"],
        not_null=["invoiceid"],
        foreign_keys={"stockitemid": DIMENSION_ID_SOURCES[model.PRODUCT]},
    ),
    TableConstraints("customers", max_lengths={"customername": MAX_NAME_LENGTH}),
    TableConstraints("people", max_lengths={"fullname": MAX_NAME_LENGTH}),
    TableConstraints("stockitems", max_lengths={"stockitemname": MAX_NAME_LENGTH}),
)

# Check families that count one finding per failing table; the others count invalid rows.
_TABLE_LEVEL_CHECK_FAMILIES = ("layer_counts", "reconciliation", "null_percent")


def quality_gate(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Build silver and gold from the archive, run the quality gate and return its saved report."""
    warehouse = open_target_warehouse(spark, target)
    restore_mart(
        ExtractArchive(spark, folder).prefetch(*model.SOURCE_TABLES), warehouse, run_at
    )
    checks.run_gate(warehouse)
    report = read_report(spark, warehouse.report_path(checks.GATE_REPORT))
    return report.drop("error").withColumnRenamed("passed", "gate_passed")


def warehouse_validation(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Restore and validate a warehouse, and return the finding count and status per check family.

    The saved ``validation`` report lists every finding with its table, key and count.
    """
    warehouse = open_target_warehouse(spark, target)
    restore(ExtractArchive(spark, folder), warehouse, run_at)
    checks.validate(warehouse)
    report = read_report(spark, warehouse.report_path(checks.VALIDATION_REPORT))
    is_failed = F.col("status") == FAIL
    is_single_finding = (
        F.col("check_name").isin(*_TABLE_LEVEL_CHECK_FAMILIES) | F.col("value").isNull()
    )
    finding_count = (
        F.when(~is_failed, 0)
        .when(is_single_finding, 1)
        .otherwise(F.col("value").cast("bigint"))
    )
    return report.groupBy(F.col("check_name").alias("family")).agg(
        F.sum(finding_count).alias("findings"),
        F.when(F.bool_or(is_failed), FAIL).otherwise(PASS).alias("status"),
        (~F.bool_and("passed")).cast("int").alias("exit_code"),
    )


def load_verification(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Restore a warehouse, save its operational reports and return its key metrics."""
    warehouse = open_target_warehouse(spark, target)
    restore(ExtractArchive(spark, folder), warehouse, run_at)
    return inspection.verify(warehouse).drop("gate_passed")


def warehouse_constraints(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Restore a warehouse and count the violations of every constraint declared on its tables."""
    warehouse = open_target_warehouse(spark, target)
    restore(ExtractArchive(spark, folder), warehouse, run_at)
    return inspection.find_constraint_violations(warehouse)


def check_unmapped_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the staged rows whose ID appears in no extract, per fact and business key.

    Dimensions retain all historical members, so exactly these rows would get a null surrogate key.
    """
    counts = _compare_facts_to_dimensions(spark, folder, dangling_counts)
    unmapped_counts = counts.toDF("fact", "business_key", "unmapped")
    return unmapped_counts.withColumn("failed", F.col("unmapped") > 0)


def unmapped_id_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the IDs flagged by ``check_unmapped_keys`` with row counts, for fixing at the source."""
    unmapped_ids = _compare_facts_to_dimensions(spark, folder, dangling_values)
    return unmapped_ids.toDF("fact", "business_key", "id", "row_count")


def _compare_facts_to_dimensions(
    spark: SparkSession, folder: str, compare: Callable[..., DataFrame]
) -> DataFrame:
    archive = ExtractArchive(spark, folder).prefetch(*ID_COLUMNS)

    def compare_fact(fact: model.Fact) -> DataFrame:
        dimension_ids = {
            role.staged_id: _read_all_dimension_ids(archive, role.dimension)
            for role in fact.roles
        }
        staged_df = stage(ArchiveState(archive), fact.staging)
        return with_label_columns(
            compare(staged_df, dimension_ids), fact=fact.table.name
        )

    return union_all(map_concurrently(spark, compare_fact, model.FACTS))


def check_dimension_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge all archived runs into the dimensions and count the errors in each SCD2 history."""
    warehouse = open_target_warehouse(spark, target)
    input_tables = get_input_tables(
        *[dimension.staging for dimension in model.DIMENSIONS]
    )
    restore_dimensions(ExtractArchive(spark, folder).prefetch(*input_tables), warehouse)
    return measurements.history_report(warehouse)


def check_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each dimension's latest extract row count with its expected current row count."""
    archive = ExtractArchive(spark, folder).prefetch(
        *ID_COLUMNS.keys() & model.SNAPSHOT_TABLES
    )
    return union_all(
        with_label_columns(
            reconcile_counts(
                _read_source_table(archive.read, name),
                _read_all_dimension_ids(archive, dimension).distinct(),
            ),
            dimension=dimension.table.name,
        )
        for dimension, (name, _) in DIMENSION_ID_SOURCES.items()
    )


def check_null_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Check the null rate of each business key column in the archive. Rates above 5% fail."""
    source_dfs = map_concurrently(
        spark, ExtractArchive(spark, folder).stored, ID_COLUMNS
    )
    return union_all(
        with_label_columns(check_null_rates(df, columns), table_name=name)
        for df, (name, columns) in zip(source_dfs, ID_COLUMNS.items(), strict=True)
    )


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count archived rows that violate primary key, not-null, foreign key or length constraints."""
    archive = ExtractArchive(spark, folder)
    return count_violations(
        SOURCE_RULES, lambda name: _read_source_table(archive.stored, name)
    )


def check_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count archived load attempts by table and status. An error of any age fails the check."""
    return ledger.count_attempts_by_status(_read_archived_ledger(spark, folder))


def recent_loads(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """Return the ``n`` most recent load attempts in the archived ledger."""
    return ledger.get_latest_entries(_read_archived_ledger(spark, folder), n)


def load_positions(
    spark: SparkSession, folder: str, planned: tuple[str, ...] = ("buyinggroups",)
) -> DataFrame:
    """Return the next load's start position for each table in the archived ledger or ``planned``."""
    return ledger.compute_positions(_read_archived_ledger(spark, folder), planned).drop(
        "last_success"
    )


def _read_archived_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ExtractArchive(spark, folder).stored(ARCHIVED_LEDGER)


def _read_source_table(read_table: Callable[[str], DataFrame], name: str) -> DataFrame:
    """Read a source table, or a single lookup list from the lookups table."""
    return (
        staging.stage_list(read_table("lookups"), name)
        if name in model.LOOKUP_LISTS
        else read_table(name)
    )


def _read_all_dimension_ids(
    archive: ExtractArchive, dimension: model.Dimension
) -> DataFrame:
    name, id_column = DIMENSION_ID_SOURCES[dimension]
    return _read_source_table(archive.stored, name).select(id_column)
