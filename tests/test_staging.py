from datetime import date
from decimal import Decimal

import pytest

from starmart.plans import staging
from tests.support import collect_sorted_rows

HEADER_SCHEMA = """
    invoiceid bigint, invoicedate date, salespersonpersonid bigint, accountspersonid bigint,
    customerid bigint
"""
TRANSACTION_SCHEMA = """
    invoiceid bigint, finalizationdate date, outstandingbalance decimal(10,2), transactiondate date
"""
MEASURE_COLUMNS = ("invoiceid", *staging.INVOICE_MEASURES)


@pytest.fixture
def stage_invoices(frame):
    """Return a function that stages four invoices with given transactions and no delivery methods."""
    invoices_df = frame(
        HEADER_SCHEMA,
        *[(invoice_id, date(2020, 1, 1), 1, 1, 1) for invoice_id in (1, 2, 3, 4)],
    )
    prices = [
        (1, Decimal("10.00")),
        (1, Decimal("5.50")),
        (2, Decimal("7.00")),
        (4, None),
    ]
    lines_df = frame("invoiceid bigint, extendedprice decimal(10,2)", *prices)
    customers_df = frame("customerid bigint, deliverycityid bigint", (1, 5))
    return lambda transactions_df: staging.stage_invoices(
        invoices_df, lines_df, customers_df, transactions_df
    )


def test_joining_lines_and_transactions_does_not_fan_out(frame, stage_invoices):
    transactions = [
        (1, date(2020, 1, 4), Decimal(0), None),
        (1, date(2020, 1, 11), Decimal(2), None),
        (2, None, Decimal(7), None),
        (4, date(2019, 12, 30), None, None),
        (None, date(2021, 1, 1), Decimal(99), None),
    ]
    assert collect_sorted_rows(
        stage_invoices(frame(TRANSACTION_SCHEMA, *transactions)), *MEASURE_COLUMNS
    ) == [
        (1, Decimal("15.50"), 10, 2),
        (2, 7, 0, 7),
        (3, None, 0, 0),
        (4, 0, -2, 0),
    ]


def test_transactions_and_delivery_methods_are_optional(stage_invoices):
    columns = ("deliverymethodid", "paymentdelay_days", "outstandingbalance")
    assert collect_sorted_rows(stage_invoices(None), *columns) == [(None, 0, 0)] * 4


@pytest.mark.parametrize("spelling", ["countryname", "ountryname"])
def test_accepts_either_spelling_of_country_name_column(frame, spelling):
    cities_df = frame(
        "cityid int, cityname string, stateprovinceid int", (1, "Port", 1), (2, " ", 9)
    )
    states_df = frame(
        "stateprovinceid int, stateprovincename string, countryid int, salesterritory string",
        (1, "Shore\n", 1, "Coast"),
    )
    countries_df = frame(f"countryid int, {spelling} string", (1, "\xa0Isle"))
    assert collect_sorted_rows(
        staging.stage_locations(cities_df, states_df, countries_df)
    ) == [
        (1, "Port", "Shore", "Isle", "Coast"),
        (2, None, None, None, None),
    ]
