from datetime import date, datetime
from decimal import Decimal

from starmart.plans import model, overviews
from tests.support import collect_sorted_rows


def test_ledger_change_log_and_dimension_are_consistent_after_load(sound_warehouse):
    stock_items = model.SNAPSHOT_TABLES["stockitems"]
    history_df = overviews.summarize_load_history(
        sound_warehouse, stock_items, model.PRODUCT
    )
    assert collect_sorted_rows(history_df) == [(datetime(2024, 3, 1), 1, 1, 2, 2, 0)]


def test_bronze_and_gold_monthly_summaries_match(sound_warehouse):
    columns = ("year", "month", "invoices", "lines", "revenue")
    expected = [(2024, 1, 1, 2, Decimal("15.50")), (2024, 2, 1, 1, 7)]
    bronze_df = overviews.summarize_bronze_by_month(sound_warehouse)
    assert collect_sorted_rows(bronze_df) == [
        (*row, date(2024, 2, 5)) for row in expected
    ]
    assert (
        collect_sorted_rows(
            overviews.summarize_facts_by_month(sound_warehouse), *columns
        )
        == expected
    )
