"""Ingest CSV extracts from branch systems, any of which may be malformed.

The input has one row per file with ``file_id``, ``table_name``, ``source_db``, ``landed_at``,
``schema_json`` and ``csv_text``, as returned by ``read_landed_files``. Branches assign their own
invoice ids, so their files need a dedicated warehouse; one loaded by another source is rejected.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starmart.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null
from starmart.operators.columns import LOADED_AT, SOURCE, align_to_schema, union_all
from starmart.operators.csv_files import audit_files, parse_valid_files
from starmart.plans.bronze import append_new_rows
from starmart.plans.ledger import ERROR, INCREMENTAL, SKIPPED, SUCCESS
from starmart.plans.model import (
    BRANCH_FILES,
    DATE,
    ID,
    INCREMENTAL_TABLES,
    INT,
    INVOICE_LINES,
    INVOICES,
    LEDGER,
    TEXT,
    SourceTable,
)
from starmart.session import checkpoint, map_concurrently, run_concurrently
from starmart.sources.json_reports import save_report
from starmart.sources.sidecar import SPARK_TYPES
from starmart.sources.warehouse import BRONZE, Warehouse

FILE_ID = "_file_id"

# Ledger strategy for files that were validated but not loaded.
VALIDATION_STRATEGY = "validation"

BRANCH_SCHEMAS = {
    INVOICES: StructType(
        [
            StructField("invoiceid", ID, nullable=False),
            StructField("customerid", ID),
            StructField("deliverymethodid", ID),
            StructField("invoicedate", DATE),
            StructField("deliveryinstructions", TEXT),
        ]
    ),
    INVOICE_LINES: StructType(
        [
            StructField("invoicelineid", ID, nullable=False),
            StructField("invoiceid", ID),
            StructField("stockitemid", ID),
            StructField("description", TEXT),
            StructField("quantity", INT),
            StructField("unitprice", SPARK_TYPES["numeric"]),
            StructField("extendedprice", SPARK_TYPES["numeric"]),
        ]
    ),
}

# A file that lands again under the same name counts as a new delivery.
_DELIVERY_KEY = ["file_id", "loaded_at"]


def load_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Load new invoice and line files, and return the outcome of every file with CSV and sidecar.

    A file that violates its sidecar schema or has a record with a null id is marked as an error and
    loads nothing. Ids are deduplicated by keeping the first record from a valid file.
    ``rows_inserted`` and ``amount`` are read back from bronze and the ledger is written last, so
    the watermark never advances past an invoice that is not stored. The load is idempotent: a
    rerun, including after a crash, adds only what is missing.
    """
    _claim_warehouse(warehouse)
    complete_files = files.where(F.col("table_name").isin(*INCREMENTAL_TABLES))
    complete_files = complete_files.dropna(subset=["csv_text", "schema_json"])
    complete_files = complete_files.withColumnRenamed("landed_at", "loaded_at")
    new_files = complete_files.join(
        warehouse.read(BRANCH_FILES), _DELIVERY_KEY, "left_anti"
    )
    outcomes = map_concurrently(
        warehouse.spark,
        partial(_load_table_files, warehouse, new_files),
        BRANCH_SCHEMAS,
    )
    warehouse.append(BRANCH_FILES, union_all(outcomes))

    processed_files = warehouse.read(BRANCH_FILES)
    _append_to_ledger(warehouse, processed_files, INCREMENTAL)
    return processed_files.join(complete_files, _DELIVERY_KEY, "left_semi").select(
        *processed_files.columns
    )


def _load_table_files(
    warehouse: Warehouse, files: DataFrame, table: SourceTable
) -> DataFrame:
    """Load one table's valid files, and return a ``BRANCH_FILES`` row for each of its files."""
    table_files = files.where(F.col("table_name") == table.name)
    records, validation_results = parse_valid_files(
        table_files, BRANCH_SCHEMAS[table], by_sidecar=True
    )
    _append_deduplicated(warehouse, table, records)

    amount = F.sum("extendedprice") if table == INVOICE_LINES else F.lit(0)
    max_date = F.max("invoicedate") if table == INVOICES else F.lit(None).cast("date")
    file_metrics = (
        warehouse.read(table.bronze)
        .groupBy(F.col(FILE_ID).alias("file_id"), F.col(LOADED_AT).alias("loaded_at"))
        .agg(
            F.count("*").alias("stored"),
            amount.alias("total"),
            max_date.alias("watermark_date"),
        )
    )
    return validation_results.join(file_metrics, _DELIVERY_KEY, "left").withColumns(
        {
            "status": F.when(F.col("sound"), SUCCESS).otherwise(ERROR),
            "rows_total": F.when(F.col("sound"), F.col("records")).otherwise(0),
            "rows_inserted": zero_if_null("stored"),
            "amount": zero_if_null("total").cast(MONEY_TOTAL_TYPE),
        }
    )


def load_invoice_files(warehouse: Warehouse, files: DataFrame) -> int:
    """Append invoices from files whose bronze columns are valid, and return the number inserted.

    This is more lenient than ``load_files`` because it ignores errors in other columns, and it
    does not write to the ledger. Invalid files are listed in the ``rejected_files`` report.
    """
    _claim_warehouse(warehouse)
    invoice_files = files.where(F.col("table_name") == INVOICES.name)
    invoice_files = invoice_files.withColumnRenamed("landed_at", "loaded_at")
    records, validation_results = parse_valid_files(
        invoice_files, BRANCH_SCHEMAS[INVOICES]
    )
    rejected_files = validation_results.where("NOT sound").select("file_id")
    rows_inserted, _ = run_concurrently(
        warehouse.spark,
        lambda: _append_deduplicated(warehouse, INVOICES, records),
        lambda: save_report(rejected_files, warehouse.report_path("rejected_files")),
    )
    return rows_inserted


def record_file_outcomes(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Validate each invoice and line file without loading it, then record and return the outcomes.

    A file missing its CSV or sidecar is skipped; it is not an attempt and gets no ledger row. No
    data is loaded, so a file's latest date is returned but does not advance the watermark.
    """
    _claim_warehouse(warehouse)
    incremental_files = files.where(F.col("table_name").isin(*INCREMENTAL_TABLES)).drop(
        "source_db"
    )
    status = (
        F.when(~F.col("complete"), SKIPPED)
        .when(F.col("sound"), SUCCESS)
        .otherwise(ERROR)
    )
    outcomes = checkpoint(
        audit_files(incremental_files, "invoicedate").select(
            "file_id",
            "table_name",
            F.col("landed_at").alias("loaded_at"),
            status.alias("status"),
            F.when(status == SUCCESS, F.col("records"))
            .otherwise(0)
            .alias("rows_total"),
            F.when(status == SUCCESS, F.col("latest_date")).alias("watermark_date"),
        )
    )
    attempts = outcomes.where(F.col("status") != SKIPPED).drop("watermark_date")
    _append_to_ledger(
        warehouse, attempts.withColumn("rows_inserted", F.lit(0)), VALIDATION_STRATEGY
    )
    return outcomes


def _claim_warehouse(warehouse: Warehouse) -> None:
    """Reserve the warehouse for branch files, or raise if another source has loaded its bronze."""
    if not warehouse.exists(BRANCH_FILES):
        if not all(
            warehouse.read(table).isEmpty() for table in warehouse.tables([BRONZE])
        ):
            raise ValueError(
                f"Another source loads {warehouse.root}; branch files need their own"
            )
        warehouse.create(BRANCH_FILES)


def _append_deduplicated(
    warehouse: Warehouse, table: SourceTable, records: DataFrame
) -> int:
    key, *value_cols = BRANCH_SCHEMAS[table].names
    audit_cols = {SOURCE: "source_db", LOADED_AT: "loaded_at", FILE_ID: "file_id"}
    payload = F.struct(
        *value_cols, *[F.col(column).alias(name) for name, column in audit_cols.items()]
    )
    first_record = F.min_by(payload, F.struct("loaded_at", "file_id", "record_number"))
    deduplicated = (
        records.groupBy(key).agg(first_record.alias("first")).select(key, "first.*")
    )
    return append_new_rows(warehouse, table.bronze, deduplicated, key)["rows_inserted"]


def _append_to_ledger(warehouse: Warehouse, outcomes: DataFrame, strategy: str) -> None:
    """Append the outcomes that are not already in the ledger."""
    warehouse.create(LEDGER)
    constant_cols = {
        "strategy": F.lit(strategy),
        "rows_updated": F.lit(0),
        "rows_deleted": F.lit(0),
    }
    entries = align_to_schema(outcomes.withColumns(constant_cols), LEDGER.schema)
    warehouse.append(LEDGER, entries.exceptAll(warehouse.read(LEDGER)))
