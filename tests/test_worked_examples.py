"""Job tests on small datasets with hand-calculated results. All names and figures are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starmart.jobs import audits, changes, checks, loads, receivables, revenue
from starmart.plans.fiscal import FISCAL_CALENDAR, FiscalRules
from starmart.reports import operations, sales
from tests.archives import build_valid_tables, write_archive
from tests.support import collect_sorted_rows

FIRST = datetime(2024, 3, 1)
SECOND = datetime(2024, 9, 1)


@pytest.fixture
def tables():
    """Return base tables with invoice 1 (2024-01-05, lines of 10 and 5.50) and 2 (2024-02-05, 7)."""
    return build_valid_tables()


@pytest.fixture
def run(spark, tmp_path, tables):
    return lambda job, **options: job(
        spark, write_archive(tmp_path, **tables), **options
    )


def add_invoice(tables, invoice_id, invoice_date, price, arrived_at=FIRST, **overrides):
    """Add an invoice with one line."""
    row = {
        "invoiceid": invoice_id,
        "invoicelineid": 100 + invoice_id,
        "invoicedate": invoice_date,
        **overrides,
    }
    row |= {"extendedprice": Decimal(price), "arrived_at": arrived_at}
    for table_name in ("invoices", "invoicelines"):
        tables[table_name].append(tables[table_name][0] | row)


def add_second_extract(tables, table_name, *row_overrides):
    """Add a second extract with one copy of the table's first row per dict of overrides."""
    tables[table_name] += [
        tables[table_name][0] | overrides | {"extracted_at": SECOND}
        for overrides in row_overrides
    ]


@pytest.fixture
def late_rows(tables):
    add_second_extract(tables, "customers", {})
    for invoice_id, invoice_date in enumerate(
        [date(2024, 2, 4), date(2024, 2, 5), date(2024, 2, 6), None], 3
    ):
        add_invoice(tables, invoice_id, invoice_date, 10 * invoice_id, SECOND)
    late_line = tables["invoicelines"][0] | {"invoicelineid": 9, "arrived_at": SECOND}
    tables["invoicelines"].append(late_line)


def test_refresh_loads_only_rows_dated_strictly_after_watermark(run, late_rows):
    assert collect_sorted_rows(run(loads.warehouse_repeated_refresh)) == [
        (2024, 1, 1, 2, Decimal("15.50"), Decimal("2.05"), 0),
        (2024, 2, 2, 2, 57, 0, 0),
    ]


def test_watermark_audit_reports_reason_for_each_missed_row(run, late_rows):
    missed_df = run(audits.watermark_loss_audit)
    assert collect_sorted_rows(
        missed_df, "invoiceid", "run_at", "watermark", "reason", "revenue_lost"
    ) == [
        (1, FIRST, date(1900, 1, 1), "late_lines", 10),
        (3, SECOND, date(2024, 2, 5), "back_dated", 30),
        (4, SECOND, date(2024, 2, 5), "same_day", 40),
        (6, SECOND, date(2024, 2, 5), "undated", 60),
    ]


def test_top_salespeople_ranks_quantity_within_top_n_by_revenue(run, tables):
    sales_by_person = {"Bo": (90, 1), "Cy": (80, 5), "Di": (1, 999)}
    for row_id, (name, (price, quantity)) in enumerate(sales_by_person.items(), 3):
        tables["people"].append(
            tables["people"][0] | {"personid": row_id, "fullname": name}
        )
        add_invoice(
            tables,
            row_id,
            date(2024, 1, 1),
            price,
            salespersonpersonid=row_id,
            quantity=quantity,
        )
    ranked_df = run(operations.top_salespeople, n=2)
    assert collect_sorted_rows(
        ranked_df, "salesperson", "revenue_rank", "quantity_rank"
    ) == [
        ("Bo", 1, 2),
        ("Cy", 2, 1),
    ]


def test_reconciliation_attributes_dropped_revenue_to_unmatched_salesperson_first(
    run, tables
):
    add_invoice(tables, 3, date(2024, 1, 6), 100, salespersonpersonid=9, stockitemid=9)
    add_invoice(tables, 4, date(2024, 1, 7), 20, stockitemid=None)
    add_invoice(tables, 5, date(2024, 1, 8), 3, stockitemid=9)
    assert collect_sorted_rows(run(audits.star_totals_reconciliation)) == [
        (2024, 1, 4, 0, Decimal("138.50"), 100, 23, Decimal("15.50")),
        (2024, 2, 1, 0, 7, 0, 0, 7),
    ]


def test_revenue_uses_category_as_of_invoice_date(run, tables):
    add_second_extract(tables, "lookups", {"lookupname": "Store"})
    add_invoice(tables, 3, date(2024, 8, 31), 1)
    add_invoice(tables, 4, date(2024, 9, 1), 40)
    assert collect_sorted_rows(run(revenue.revenue_by_historic_category)) == [
        (2024, "Kiosk", "Store", 4, Decimal("23.50")),
        (2024, "Store", "Store", 1, 40),
    ]


def test_revenue_growth_compares_to_previous_calendar_year(run, tables):
    add_invoice(tables, 3, date(2023, 6, 1), 15)
    add_invoice(tables, 4, date(2021, 6, 1), 99)
    kiosk_growth_df = run(sales.revenue_growth).where("member = 'Kiosk'")
    assert collect_sorted_rows(kiosk_growth_df, "year", "growth_pct") == [
        (2021, None),
        (2023, None),
        (2024, 50),
    ]


def test_payments_are_summed_by_year_method_and_type(run, tables):
    base_payment = {
        "transactiondate": date(2024, 1, 9),
        "transactiontypeid": 1,
        "paymentmethodid": 1,
    }
    add_second_extract(
        tables,
        "customertransactions",
        base_payment | {"transactionamount": Decimal(-4)},
        base_payment | {"customertransactionid": 2, "transactionamount": Decimal(-6)},
        base_payment
        | {
            "customertransactionid": 3,
            "transactionamount": Decimal(30),
            "paymentmethodid": 8,
        },
    )
    columns = ("year", "payment_method", "transaction_type", "transactions", "amount")
    assert collect_sorted_rows(run(receivables.payments_breakdown), *columns) == [
        (2024, None, "Charge", 1, 30),
        (2024, "Cash", "Charge", 2, -10),
    ]


def test_upsert_updates_existing_months_and_inserts_new_months(run, tables):
    add_invoice(tables, 3, date(2024, 1, 20), 1, SECOND)
    add_invoice(tables, 4, date(2024, 8, 20), 2, SECOND)
    merged_df = run(loads.monthly_aggregate_upsert)
    assert collect_sorted_rows(
        merged_df, "month", "stockitemid", "lines", "revenue", "merge_action"
    ) == [
        (1, 1, 2, 11, "updated"),
        (1, 2, 1, Decimal("5.50"), "kept"),
        (2, 1, 1, 7, "kept"),
        (8, 1, 1, 2, "inserted"),
    ]


def test_column_change_counts_include_only_updates(run, tables):
    add_second_extract(
        tables,
        "customers",
        {"paymentdays": 7},
        {"customerid": 2, "customername": "New"},
    )
    changed_columns_df = run(changes.column_change_counts).where("edited > 0")
    assert collect_sorted_rows(changed_columns_df, "column_name", "edited") == [
        ("paymentdays", 1)
    ]


def test_unmapped_id_list_counts_rows_per_id_and_excludes_nulls(run, tables):
    add_invoice(tables, 3, date(2024, 1, 6), 1, stockitemid=77)
    add_invoice(
        tables,
        4,
        date(2024, 1, 6),
        1,
        stockitemid=77,
        deliverymethodid=5,
        customerid=None,
    )
    assert collect_sorted_rows(run(checks.unmapped_id_list)) == [
        ("factinvoices", "deliverymethodid", 5, 1),
        ("factsales", "stockitemid", 77, 2),
    ]


def test_year_to_date_resets_at_fiscal_year_start(run, warehouse):
    rules = FiscalRules(first_month=2, holidays=((1, 31),))
    daily_rows = collect_sorted_rows(
        run(loads.fiscal_cumulative_sales, target=warehouse.root, rules=rules)
    )
    assert len(daily_rows) == 32
    assert [daily_rows[26], daily_rows[27], daily_rows[31]] == [
        (
            "Coast",
            date(2024, 1, 31),
            2024,
            4,
            12,
            "Wednesday",
            True,
            0,
            Decimal("15.50"),
        ),
        ("Coast", date(2024, 2, 1), 2025, 1, 1, "Thursday", False, 0, 0),
        ("Coast", date(2024, 2, 5), 2025, 1, 1, "Monday", False, 7, 7),
    ]
    assert warehouse.read(FISCAL_CALENDAR).count() == 21 * 365 + 5


def test_rollforward_loads_new_extract_idempotently(run, tables, warehouse):
    initial_balance = Decimal("2.05")
    run(receivables.receivables_rollforward, target=warehouse.root)
    transaction_update = {"customerid": 4, "outstandingbalance": Decimal(1)}
    add_second_extract(tables, "customertransactions", transaction_update)
    run(receivables.receivables_rollforward, target=warehouse.root)
    assert collect_sorted_rows(
        run(receivables.receivables_rollforward, target=warehouse.root)
    ) == [
        (FIRST, None, 0, initial_balance, 0, 0, initial_balance),
        (SECOND, None, initial_balance, 0, 0, initial_balance, 0),
        (SECOND, 4, 0, 1, 0, 0, 1),
    ]
