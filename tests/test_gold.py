from unittest import mock

import pytest

from starmart.jobs.common import DEFAULT_RUN_AT
from starmart.plans import gold, model
from starmart.plans.refresh import restore_mart
from starmart.session import is_broadcast_size
from starmart.sources.archive import ExtractArchive
from tests.support import collect_sorted_rows


def test_large_dimensions_change_sales_load_strategy_but_not_result(
    spark, warehouse, awkward_archive, settings
):
    fact = model.SALES_FACT
    load_by_invoice_spy = mock.Mock(wraps=gold.load_sales_by_invoice)
    with mock.patch.object(gold, "load_sales_by_invoice", load_by_invoice_spy):
        restore_mart(ExtractArchive(spark, awkward_archive), warehouse, DEFAULT_RUN_AT)
        expected_rows = collect_sorted_rows(warehouse.read(fact.table))
        assert not load_by_invoice_spy.called
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        gold.load_facts(warehouse)
        assert load_by_invoice_spy.called
    assert collect_sorted_rows(warehouse.read(fact.table)) == expected_rows

    lines_df = warehouse.read(model.STG_SALES)
    invoices_df = warehouse.read(model.STG_INVOICES)
    unmapped_counts = gold.load_sales_by_invoice(warehouse, lines_df, invoices_df)
    assert unmapped_counts["productkey"] and unmapped_counts["customerkey"]
    assert gold.load_fact(warehouse, fact, lines_df) == unmapped_counts


@pytest.mark.parametrize(
    ("threshold", "largest"),
    [("2048", 2048), ("10485760b", 10 << 20), ("64MB", 64 << 20)],
)
def test_is_broadcast_size_uses_session_threshold(spark, settings, threshold, largest):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert is_broadcast_size(spark, largest)
    assert not is_broadcast_size(spark, largest + 1)
