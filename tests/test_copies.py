import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart.operators.copies import mark_new_rows, deduplicate_by_key
from starmart.plans import ledger, model
from starmart.plans.bronze import load_increment
from starmart.plans.state import deduplicate_invoice_lines
from tests.support import InMemorySource, collect_sorted_rows

LINE_SCHEMA = "id bigint, invoice bigint, note string"
T1 = datetime(2020, 2, 1)
T2 = datetime(2020, 3, 1)


def make_lines(line_ids):
    return [(line_id, line_id // 4 or None, f"line {line_id}") for line_id in line_ids]


@pytest.fixture
def source(spark, frame):
    """Return a factory for in-memory sources.

    Each source has invoices 1 to n on consecutive days, the given lines, and
    ``others`` additional lines on invoice 1 to simulate skew.
    """

    def make_source(invoice_count, lines, others=0):
        invoices_df = spark.range(1, invoice_count + 1).selectExpr(
            "id", "make_date(2020, 1, int(id))"
        )
        skewed_lines_df = spark.range(100, 100 + others).selectExpr("id", "1L")
        return InMemorySource(
            invoices=invoices_df.toDF("invoiceid", "invoicedate"),
            invoicelines=frame("invoicelineid bigint, invoiceid bigint", *lines).union(
                skewed_lines_df
            ),
        )

    return make_source


def test_removes_duplicates_and_flags_new_keys(frame):
    rng = random.Random(5)
    incoming_ids = rng.choices(range(80), k=150)
    existing_ids = rng.choices(range(100), k=50)
    batch_df = frame(LINE_SCHEMA, *make_lines(incoming_ids))
    distinct_lines = make_lines(sorted({*incoming_ids}))
    assert collect_sorted_rows(deduplicate_by_key(batch_df, "id")) == distinct_lines
    marked_df = mark_new_rows(
        batch_df, frame(LINE_SCHEMA, *make_lines(existing_ids)), "id"
    )
    assert collect_sorted_rows(marked_df) == [
        (*line, line[0] not in existing_ids) for line in distinct_lines
    ]


@pytest.mark.parametrize("others", [0, 50_000], ids=["even", "hot invoice"])
def test_deduplicates_line_ids_across_invoices(warehouse, source, others):
    initial_source = source(2, [(7, 1), (7, 2)], others)
    load_increment(warehouse, initial_source, T1)
    load_increment(warehouse, source(3, [(7, 3), (8, 3)], others), T2)
    bronze_df = warehouse.read(model.INVOICE_LINES.bronze).where("invoicelineid < 100")
    assert collect_sorted_rows(bronze_df, "invoicelineid") == [(7,), (8,)]
    assert (
        deduplicate_invoice_lines(initial_source.read("invoicelines")).count()
        == 1 + others
    )


def test_null_line_id_fails_load_without_advancing_watermark(warehouse, source):
    entries = load_increment(warehouse, source(1, [(7, 1), (None, 1)]), T1)
    assert {entry.status for entry in entries} == {"ERROR"}
    assert not warehouse.exists(model.INVOICE_LINES.bronze)
    assert ledger.read_invoice_position(warehouse).watermark == ledger.INITIAL_WATERMARK


def test_range_partition_size_stays_bounded_for_large_batch(spark, monkeypatch):
    monkeypatch.setattr("starmart.operators.copies.MAX_RANGE_ROWS", 100, raising=False)
    marked_df = mark_new_rows(spark.range(4_000), spark.range(300), "id")
    assert (
        max(
            row_count
            for _, row_count in marked_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 200
    )
    assert collect_sorted_rows(marked_df) == [(key, key >= 300) for key in range(4_000)]


def test_large_incremental_load_limits_rows_per_file(warehouse, source, monkeypatch):
    monkeypatch.setattr("starmart.operators.copies.MAX_RANGE_ROWS", 200, raising=False)
    entries = load_increment(warehouse, source(1, [(100, 1)], others=4_000), T1)
    assert [entry.rows_inserted for entry in entries] == [1, 4_000]
    rows_per_file_df = (
        warehouse.read(model.INVOICE_LINES.bronze).groupBy(F.input_file_name()).count()
    )
    assert max(row_count for _, row_count in rows_per_file_df.collect()) <= 400
