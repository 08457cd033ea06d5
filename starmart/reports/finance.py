"""Invoicing and accounts receivable reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal
from starmart.functions.numbers import (
    mean,
    mean_to_cents,
    money_sum,
    zero_if_null,
    percent,
)
from starmart.operators.ordering import top_n_rows
from starmart.reports.filters import NO_FILTERS, Filters
from starmart.reports.ranking import order_by_measure_desc
from starmart.reports.star import StarLocation, open_star
from starmart.session import checkpoint_and_measure

# Inclusive upper bounds of the aging buckets, in days. A final open-ended bucket holds the rest.
AGING_BUCKET_LIMITS = (30, 60, 90, 365)

INVOICE_COLUMNS = (
    "invoiceid",
    "invoicedate",
    "customer",
    "category",
    "salesterritory",
    "delivery_method",
    "salesperson",
    "invoiceamount",
    "outstandingbalance",
    "paymentdelay_days",
)


def invoice_list(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return invoices with their attributes and measures, even if the salesperson is unknown."""
    return open_star(spark, location).invoices(INVOICE_COLUMNS, filters)


def invoice_kpis(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return one row with the invoice count, mean amount, mean delay and outstanding balance.

    All values are zero if there are no invoices.
    """
    totals = open_star(spark, location).invoice_totals([], filters)
    return totals.select(
        zero_if_null("invoices").alias("invoices"),
        zero_if_null(mean("invoiced", "priced")).alias("avg_invoice"),
        zero_if_null(mean("delay_days", "invoices")).alias("avg_delay"),
        zero_if_null("outstanding").alias("outstanding"),
    )


def receivables_ratio(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return one row with the total outstanding, total invoiced and percentage outstanding."""
    totals = open_star(spark, location).invoice_totals([], filters)
    return totals.select(
        zero_if_null("outstanding").alias("total_outstanding"),
        zero_if_null("invoiced").alias("total_invoiced"),
        zero_if_null(percent("outstanding", "invoiced")).alias("ar_ratio"),
    )


def outstanding_by_territory(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the outstanding balance and invoiced amount for each sales territory with invoices."""
    totals = open_star(spark, location).invoice_totals(["salesterritory"], filters)
    territories = totals.select("salesterritory", "outstanding", "invoiced")
    return territories.orderBy(*order_by_measure_desc("outstanding", "salesterritory"))


def receivables_aging(
    spark: SparkSession,
    location: StarLocation,
    filters: Filters = NO_FILTERS,
    as_of: date | None = None,
) -> DataFrame:
    """Return the outstanding balance by territory and aging bucket.

    Invoice age is measured in days at ``as_of``, which defaults to the latest invoice date. Each
    bucket spans ``min_age`` to ``max_age``, and ``max_age`` is null for the oldest bucket. Invoices
    dated after ``as_of`` fall into the first bucket.
    """
    daily_totals, metrics = checkpoint_and_measure(
        open_star(spark, location).invoice_totals(
            ["salesterritory", "invoicedate"], filters
        ),
        newest=F.max(F.unix_date("invoicedate")),
    )
    as_of_date = (
        date_literal(as_of)
        if as_of
        else F.date_from_unix_date(F.lit(metrics["newest"]))
    )
    age = F.datediff(as_of_date, "invoicedate")
    limits = F.lit(list(AGING_BUCKET_LIMITS))
    min_age = zero_if_null(F.array_max(F.filter(limits, lambda limit: limit < age)) + 1)
    max_age = F.array_min(F.filter(limits, lambda limit: limit >= age))
    return daily_totals.groupBy(
        "salesterritory", min_age.alias("min_age"), max_age.alias("max_age")
    ).agg(
        F.sum("invoices").alias("invoices"),
        money_sum("outstanding").alias("outstanding"),
    )


def outstanding_by_customer(
    spark: SparkSession,
    location: StarLocation,
    filters: Filters = NO_FILTERS,
    n: int = 30,
) -> DataFrame:
    """Return the top ``n`` customers by balance due, with invoiced amount and mean payment delay."""
    group_cols = ["customer", "category", "salesterritory"]
    totals = open_star(spark, location).invoice_totals(group_cols, filters)
    avg_delay = mean_to_cents("delay_days", "invoices").alias("avg_delay")
    debtors = totals.where(F.col("outstanding") > 0).select(
        *group_cols, "outstanding", "invoiced", avg_delay
    )
    return top_n_rows(debtors, order_by_measure_desc("outstanding", *group_cols), n)
