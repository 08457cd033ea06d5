"""Transforms that clean and denormalize source tables into staging rows.

These are pure functions of tables with one row per key. An unmatched lookup yields null and never
drops a row. Passing ``None`` for an optional table leaves its columns empty and skips its join.
``per`` lists extra columns, such as a run time, that all inputs share and every join key includes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starmart.functions.numbers import MONEY_TOTAL_TYPE, money_sum_or_zero, zero_if_null
from starmart.functions.text import clean_text
from starmart.operators.columns import align_to_schema, drop_audit_columns
from starmart.operators.joins import join_many_to_one
from starmart.plans.model import LOOKUP_LISTS, STG_INVOICES, STG_PAYMENTS, STG_SALES
from starmart.sources.warehouse import Table

HEADER_COLUMNS = (
    "invoiceid",
    "invoicedate",
    "salespersonpersonid",
    "accountspersonid",
    "customerid",
    "deliverymethodid",
)
LINE_MEASURES = ("quantity", "unitprice", "taxamount", "extendedprice", "lineprofit")
INVOICE_MEASURES = ("invoiceamount", "paymentdelay_days", "outstandingbalance")


def stage_employees(people: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Stage all people, including non-employees, since an invoice may reference any of them."""
    return people.select(
        *per, "personid", _clean_column("fullname"), F.col("issalesperson").cast("int")
    )


def stage_products(items: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Stage stock items with their name and brand."""
    return items.select(
        *per, "stockitemid", _clean_column("stockitemname"), _clean_column("brand")
    )


def stage_list(lookups: DataFrame, listname: str, per: Sequence[str] = ()) -> DataFrame:
    """Stage one list from the lookups table, using that list's id and name column names."""
    id_column, name_column = LOOKUP_LISTS[listname]
    return lookups.where(F.col("listname") == listname).select(
        *per,
        F.col("lookupid").alias(id_column),
        _clean_column("lookupname", name_column),
    )


def stage_customers(
    customers: DataFrame, lookups: DataFrame | None, per: Sequence[str] = ()
) -> DataFrame:
    """Stage customers with their category name."""
    category = _null_string("category")
    if lookups is not None:
        categories = stage_list(lookups, "customercategories", per)
        customers = join_many_to_one(
            customers, categories, ["customercategoryid", *per]
        )
        category = F.col("customercategoryname").alias("category")
    return customers.select(
        *per, "customerid", _clean_column("customername"), category, "deliverycityid"
    )


def stage_locations(
    cities: DataFrame,
    states: DataFrame | None,
    countries: DataFrame | None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Stage cities with their state, and that state's country and sales territory."""
    city_columns = [
        *per,
        F.col("cityid").alias("locationid"),
        _clean_column("cityname", "city"),
    ]
    if states is None:
        return cities.select(
            *city_columns, *map(_null_string, ("state", "country", "salesterritory"))
        )
    country = _null_string("country")
    if countries is not None:
        # Some installations of the source system spell this column without its first letter.
        name_column = (
            "ountryname" if "ountryname" in countries.columns else "countryname"
        )
        country_names = countries.select(
            *per, "countryid", _clean_column(name_column, "country")
        )
        states = join_many_to_one(states, country_names, ["countryid", *per])
        country = F.col("country")
    regions = states.select(
        *per,
        "stateprovinceid",
        _clean_column("stateprovincename", "state"),
        country,
        _clean_column("salesterritory"),
    )
    locations = join_many_to_one(cities, regions, ["stateprovinceid", *per])
    return locations.select(*city_columns, "state", "country", "salesterritory")


def stage_sales(
    lines: DataFrame, invoices: DataFrame, customers: DataFrame
) -> DataFrame:
    """Stage every invoice line with its header columns and the customer's delivery city.

    The city is added to the invoices first, so the much larger line table is joined only once.
    """
    headers = with_delivery_city(select_invoice_headers(invoices), customers)
    return _conform_to_table(
        STG_SALES, join_many_to_one(select_line_items(lines), headers, "invoiceid")
    )


def stage_invoices(
    invoices: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    transactions: DataFrame | None,
) -> DataFrame:
    """Stage every invoice with its delivery city, amount, payment delay and outstanding balance."""
    enriched = with_settlement(
        with_invoice_amount(select_invoice_headers(invoices), lines), transactions
    )
    return _conform_to_table(STG_INVOICES, with_delivery_city(enriched, customers))


def stage_payments(transactions: DataFrame) -> DataFrame:
    """Stage all customer transactions, both charges and receipts."""
    return _conform_to_table(
        STG_PAYMENTS, transactions.withColumnRenamed("transactionamount", "amount")
    )


def select_invoice_headers(invoices: DataFrame) -> DataFrame:
    """Select the invoice columns the mart uses, adding a null ``deliverymethodid`` if missing."""
    if "deliverymethodid" not in invoices.columns:
        invoices = invoices.withColumn("deliverymethodid", F.lit(None).cast("bigint"))
    return invoices.select(*HEADER_COLUMNS)


def select_line_items(lines: DataFrame) -> DataFrame:
    """Select the line columns the mart uses, renaming the line id to ``saleskey``."""
    sales_key = F.col("invoicelineid").alias("saleskey")
    return lines.select(sales_key, "invoiceid", "stockitemid", *LINE_MEASURES)


def aggregate_invoice_amounts(lines: DataFrame) -> DataFrame:
    """Return the total price, including tax, of each invoice that has lines."""
    return _group_by_invoice(lines).agg(
        money_sum_or_zero("extendedprice").alias("invoiceamount")
    )


def aggregate_settlements(transactions: DataFrame) -> DataFrame:
    """Return each invoice's total balance, latest finalization date and first transaction date."""
    return _group_by_invoice(transactions).agg(
        money_sum_or_zero("outstandingbalance").alias("outstandingbalance"),
        F.max("finalizationdate").alias("finalizationdate"),
        F.min("transactiondate").alias("transactiondate"),
    )


def with_invoice_amount(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``invoiceamount``, which is null only for an invoice without lines."""
    return invoices.join(aggregate_invoice_amounts(lines), "invoiceid", "left")


def with_settlement(invoices: DataFrame, transactions: DataFrame | None) -> DataFrame:
    """Add ``paymentdelay_days`` and ``outstandingbalance``; both default to zero when unknown.

    The delay runs from the invoice date to the latest finalization date, and may be negative.
    """
    delay = F.lit(0)
    balance = F.lit(0).cast(MONEY_TOTAL_TYPE)
    if transactions is not None:
        invoices = invoices.join(
            aggregate_settlements(transactions), "invoiceid", "left"
        )
        delay = zero_if_null(F.datediff("finalizationdate", "invoicedate"))
        balance = zero_if_null("outstandingbalance")
    enriched = invoices.withColumns(
        {"paymentdelay_days": delay, "outstandingbalance": balance}
    )
    return enriched.drop("finalizationdate", "transactiondate")


def with_delivery_city(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's ``deliverycityid``; null if the customer is unknown."""
    return join_many_to_one(
        invoices, customers.select("customerid", "deliverycityid"), "customerid"
    )


def _group_by_invoice(df: DataFrame) -> GroupedData:
    return df.where(F.col("invoiceid").isNotNull()).groupBy("invoiceid")


def _conform_to_table(table: Table, df: DataFrame) -> DataFrame:
    return drop_audit_columns(align_to_schema(df, table.schema))


def _clean_column(column: str, name: str | None = None) -> Column:
    return clean_text(column).alias(name or column)


def _null_string(name: str) -> Column:
    return F.lit(None).cast("string").alias(name)
