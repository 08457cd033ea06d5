import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from starmart.plans import aggregates, ledger, model
from starmart.streaming import loads, revenue
from starmart.streaming.batches import FileFeed
from tests.support import collect_sorted_rows

INVOICE_SCHEMA = "invoiceid bigint, invoicedate date"
LINE_SCHEMA = """
    invoicelineid bigint, invoiceid bigint, extendedprice decimal(10,2), lineprofit decimal(10,2)
"""
PERSON_SCHEMA = (
    "personid bigint, fullname string, issalesperson int, extracted_at timestamp_ntz"
)
T1, T2, T3, T4 = (datetime(2020, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def land(frame):
    def write_file(source, *rows):
        frame(source.schema, *rows).coalesce(1).write.mode("append").parquet(
            source.path
        )

    return write_file


def crash_after(module, func_name, start_query):
    """Run a stream that fails right after ``func_name``, so Spark replays the batch on restart."""
    original_func = getattr(module, func_name)

    def call_then_fail(*args):
        original_func(*args)
        raise OSError("machine lost")

    with mock.patch.object(module, func_name, call_then_fail):
        with pytest.raises(StreamingQueryException, match="machine lost"):
            start_query().awaitTermination()


@pytest.mark.parametrize("last_step", [(loads, "append_new_rows"), (ledger, "record")])
def test_lines_and_batches_are_recorded_exactly_once_across_replays(
    tmp_path, warehouse, land, last_step
):
    source = FileFeed(
        str(tmp_path / "lines"), "invoicelineid bigint", max_files_per_batch=1
    )

    def start_query():
        return loads.stream_to_bronze(warehouse, source, model.INVOICE_LINES)

    land(source, [1], [1], [9])
    land(source, [9], [5])
    start_query().awaitTermination()
    land(source, [1], [2])
    crash_after(*last_step, start_query)
    start_query().awaitTermination()
    bronze_df = warehouse.read(model.INVOICE_LINES.bronze)
    assert collect_sorted_rows(bronze_df, "invoicelineid", "_source") == [
        (n, "wholesale") for n in (1, 2, 5, 9)
    ]
    entries = collect_sorted_rows(
        warehouse.read(model.LEDGER), "loaded_at", "rows_total", "rows_inserted"
    )
    assert [entry[1:] for entry in entries] == [(2, 2), (2, 1), (2, 1)]


def test_scd2_history_is_preserved_when_multi_extract_batch_is_replayed(
    tmp_path, warehouse, land
):
    source = FileFeed(str(tmp_path / "people"), PERSON_SCHEMA)

    def start_query():
        return loads.stream_to_dimension(warehouse, source, model.EMPLOYEE)

    land(source, (1, "Ash", 1, T1), (2, "Bo", 0, T1))
    start_query().awaitTermination()
    land(
        source,
        (1, "Ashley", 1, T2),
        (1, "Ash", 1, T3),
        (1, " Ash ", 1, T4),
        (2, "Bo", 0, T4),
    )
    crash_after(loads, "merge_dimension", start_query)
    start_query().awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(model.EMPLOYEE.table), *model.EMPLOYEE.spec.history_columns
    ) == [
        (1, 1, 1, "Ash", 1, T1, T2),
        (2, 2, 1, "Bo", 0, T1, None),
        (3, 1, 2, "Ashley", 1, T2, T3),
        (4, 1, 3, "Ash", 1, T3, None),
    ]


def test_stream_to_dimension_rejects_multi_table_dimension(warehouse):
    with pytest.raises(ValueError, match="several tables"):
        loads.stream_to_dimension(
            warehouse, FileFeed("unused", PERSON_SCHEMA), model.LOCATION
        )


def test_monthly_revenue_matches_batch_result_regardless_of_arrival_order(
    tmp_path, warehouse, land
):
    rng = random.Random(8)
    invoice_dates = {
        n: rng.choice([None, date(2024, 1, 31), date(2024, 2, 1)]) for n in range(30)
    }
    lines = [
        (n, rng.choice([None, 77, *invoice_dates]), Decimal(n), None)
        for n in range(200)
    ]
    invoice_source = FileFeed(f"{tmp_path}/invoices", INVOICE_SCHEMA)
    line_source = FileFeed(f"{tmp_path}/lines", LINE_SCHEMA)

    def start_query():
        return revenue.stream_monthly_revenue(warehouse, invoice_source, line_source)

    invoice_rows = rng.sample([*invoice_dates.items()] * 2, 60)
    line_rows = rng.sample(lines * 2, 400)
    for batch_index in range(3):
        land(invoice_source, *invoice_rows[batch_index::3])
        land(line_source, *line_rows[batch_index::3])
        if batch_index:
            crash_after(
                revenue, ["batch_share", "merge_totals"][batch_index - 1], start_query
            )
        start_query().awaitTermination()

    expected_counts = Counter()
    expected_revenue = Counter()
    for _, invoice_id, price, _ in lines:
        if invoice_dates.get(invoice_id):
            expected_counts[invoice_dates[invoice_id].month] += 1
            expected_revenue[invoice_dates[invoice_id].month] += price
    revenue_df = warehouse.read(revenue.MONTHLY_REVENUE)
    assert collect_sorted_rows(revenue_df, "month", "lines", "revenue", "profit") == [
        (month, expected_counts[month], expected_revenue[month], 0) for month in (1, 2)
    ]


def test_merge_totals_is_idempotent(frame, warehouse):
    table = aggregates.MONTHLY_PRODUCT_SALES
    for batch_id in (1, 2, 2, 1):
        totals_df = frame("item int, lines bigint", (None, 10), (batch_id, 1))
        aggregates.merge_totals(warehouse, table, totals_df, ["item"], batch_id)
    assert collect_sorted_rows(warehouse.read(table), "item", "lines") == [
        (None, 20),
        (1, 1),
        (2, 1),
    ]
