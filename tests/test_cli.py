from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.cli import main
from starmart.plans import model
from starmart.plans.staging import stage_list
from starmart.sources.json_reports import read_report
from starmart.streaming.revenue import INVOICE_SCHEMA, LINE_SCHEMA, MONTHLY_REVENUE
from tests.support import collect_sorted_rows, write_file


def test_refresh_succeeds_after_restore(spark, warehouse, sound_archive):
    source_args = ["--archive", sound_archive]
    assert main(["restore", warehouse.root, *source_args], spark) == 0
    assert main(["refresh", warehouse.root, *source_args], spark) == 0
    assert warehouse.read(model.SALES_FACT.table).count() == 3
    assert warehouse.read(model.SNAPSHOT_TABLES["stockitems"].bronze).count() == 2
    with pytest.raises(ValueError, match="empty warehouse"):
        main(["restore", warehouse.root, *source_args], spark)


def test_quality_gate_failure_fails_refresh_but_keeps_loaded_data(
    spark, warehouse, awkward_archive, caplog
):
    assert main(["refresh", warehouse.root, "--archive", awkward_archive], spark) == 1
    assert not warehouse.read(model.SALES_FACT.table).isEmpty()
    assert "gold.factsales.productkey is null in" in caplog.text
    assert main(["verify", warehouse.root], spark) == 0
    layer_counts_df = read_report(spark, warehouse.report_path("layer_counts"))
    assert layer_counts_df.count() == len(model.ALL_TABLES)


def test_constraints_command_fails_on_invalid_scd2_history(spark, copy):
    assert main(["constraints", copy.root], spark) == 0
    table = model.PAYMENT_METHOD.table
    copy.replace(table, copy.read(table).withColumn("version", F.lit(2)))
    assert main(["constraints", copy.root], spark) == 1


def test_job_writes_to_target_and_saves_result(
    spark, tmp_path, warehouse, sound_archive
):
    command = [
        "job",
        "customer_change_log",
        "--archive",
        sound_archive,
        "--target",
        warehouse.root,
    ]
    assert main(command, spark) == 0
    assert main([*command, "--to", f"{tmp_path}/result"], spark) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "_change_op"
    ) == [("INSERT",)]
    with pytest.raises(SystemExit, match="no --target"):
        main(["job", "row_hash", *command[2:]], spark)


def test_branch_files_command_loads_valid_file_and_fails_on_malformed_file(
    spark, tmp_path, warehouse
):
    sidecar = (
        '[{"column_name": "invoiceid", "data_type": "bigint", "is_nullable": "NO"}]'
    )
    command = ["branch-files", warehouse.root, "--folders", f"{tmp_path}/drops/*"]
    exit_codes = []
    # The second file is intentionally malformed.
    for branch, csv_text in {
        "north": "invoiceid\n1\n",
        "south": "invoiceid\n2\nx\n",
    }.items():
        write_file(tmp_path / "drops" / branch / "invoices.csv", csv_text)
        write_file(tmp_path / "drops" / branch / "_schema/invoices.json", sidecar)
        exit_codes.append(main(command, spark))
    assert exit_codes == [0, 1]
    assert collect_sorted_rows(
        warehouse.read(model.INVOICES.bronze), "invoiceid", "_source"
    ) == [(1, "north")]


def test_streams_process_available_data_and_stop(spark, frame, tmp_path, warehouse):
    invoices_path = f"{tmp_path}/invoices"
    lines_path = f"{tmp_path}/lines"
    frame(INVOICE_SCHEMA, (1, date(2024, 1, 5))).write.parquet(invoices_path)
    frame(LINE_SCHEMA, (7, 1, Decimal(3), None)).write.parquet(lines_path)
    commands = [
        [
            "stream",
            warehouse.root,
            "invoices",
            "--folder",
            invoices_path,
            "--schema",
            INVOICE_SCHEMA,
        ],
        [
            "stream-revenue",
            warehouse.root,
            "--invoices",
            invoices_path,
            "--lines",
            lines_path,
        ],
    ]
    assert [main(command, spark) for command in commands] == [0, 0]
    assert collect_sorted_rows(warehouse.read(model.INVOICES.bronze), "invoiceid") == [
        (1,)
    ]
    assert collect_sorted_rows(warehouse.read(MONTHLY_REVENUE), "month", "revenue") == [
        (1, 3)
    ]


def test_top_option_limits_report_rows(spark, tmp_path, sound_archive):
    command = [
        "report",
        "top_products",
        sound_archive,
        "--top",
        "1",
        "--to",
        str(tmp_path),
    ]
    assert main(command, spark) == 0
    assert collect_sorted_rows(read_report(spark, str(tmp_path)), "product") == [
        ("Mug",)
    ]
