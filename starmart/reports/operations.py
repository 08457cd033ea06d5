"""Reports on salesperson performance, and on invoices and payment delays by delivery method."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import mean_to_cents
from starmart.operators.ordering import top_n_rows
from starmart.operators.summaries import five_number_summary, histogram
from starmart.reports.filters import NO_FILTERS, Filters
from starmart.reports.ranking import order_by_measure_desc
from starmart.reports.star import StarLocation, open_star

NO_DELIVERY_METHOD = "(none)"

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def salesperson_performance(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return revenue, profit, invoice count and quantity per flagged salesperson with sales."""
    totals = _salesperson_totals(spark, location, filters)
    return totals.orderBy(*order_by_measure_desc("revenue", "salesperson"))


def top_salespeople(
    spark: SparkSession,
    location: StarLocation,
    filters: Filters = NO_FILTERS,
    n: int = 15,
) -> DataFrame:
    """Return the top ``n`` salespeople by revenue, with their quantity rank within that group."""
    totals = _salesperson_totals(spark, location, filters)
    top_by_revenue = top_n_rows(
        totals, order_by_measure_desc("revenue", "salesperson"), n, "revenue_rank"
    )
    ranked = top_n_rows(
        top_by_revenue,
        [F.desc_nulls_last("quantity"), "revenue_rank"],
        n,
        "quantity_rank",
    )
    return ranked.select(*totals.columns, "revenue_rank", "quantity_rank").orderBy(
        "revenue_rank"
    )


def _salesperson_totals(
    spark: SparkSession, location: StarLocation, filters: Filters
) -> DataFrame:
    totals = open_star(spark, location).sales_totals(
        ["salesperson", "issalesperson"], filters
    )
    salespeople = totals.where(F.col("issalesperson") == 1)
    return salespeople.select(
        "salesperson", "revenue", "profit", "invoices", "quantity"
    )


def delivery_vs_delay(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return each invoice's delivery method, payment delay (0 if unsettled) and amount."""
    columns = ["invoiceid", "delivery_method", "paymentdelay_days", "invoiceamount"]
    return _invoices_with_delivery_method(spark, location, columns, filters)


def payment_delay_distribution(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return each invoice's payment delay for client-side binning, without reading invoice lines."""
    return open_star(spark, location).invoices(
        ["invoiceid", "paymentdelay_days"], filters
    )


def delivery_summary(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the invoice count, mean payment delay and mean amount by delivery method."""
    totals = open_star(spark, location).invoice_totals(["delivery_method"], filters)
    summary = totals.select(
        _delivery_method_label().alias("delivery_method"),
        "invoices",
        mean_to_cents("delay_days", "invoices").alias("avg_delay_days"),
        mean_to_cents("invoiced", "priced").alias("avg_invoice"),
    )
    return summary.orderBy(*order_by_measure_desc("invoices", "delivery_method"))


def delay_box_stats(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the exact five-number summary of payment delay for each delivery method."""
    delays = _invoices_with_delivery_method(
        spark, location, ["delivery_method", "paymentdelay_days"], filters
    )
    summary = five_number_summary(delays, ["delivery_method"], "paymentdelay_days")
    return summary.withColumnsRenamed(
        {"n": "invoices", "min": "min_delay", "max": "max_delay"}
    )


def delay_histogram(
    spark: SparkSession,
    location: StarLocation,
    filters: Filters = NO_FILTERS,
    bins: int = 40,
) -> DataFrame:
    """Return invoice counts in equal-width bins of payment delay, including empty bins."""
    delays = payment_delay_distribution(spark, location, filters)
    return histogram(delays, "paymentdelay_days", bins).withColumnRenamed(
        "n", "invoices"
    )


def approx_invoice_quantiles(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return approximate quartiles and the 95th percentile of invoice amount by delivery method.

    Amounts have too high a cardinality to count per value, so each task builds a mergeable sketch.
    """
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    amounts = _invoices_with_delivery_method(
        spark, location, ["delivery_method", "invoiceamount"], filters
    )
    estimates = F.percentile_approx(
        "invoiceamount", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        amounts.where(F.col("invoiceamount").isNotNull())
        .groupBy("delivery_method")
        .agg(
            F.count("*").alias("invoices"),
            F.min("invoiceamount").alias("min_amount"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("invoiceamount").alias("max_amount"),
        )
    )


def _invoices_with_delivery_method(
    spark: SparkSession,
    location: StarLocation,
    columns: Sequence[str],
    filters: Filters,
) -> DataFrame:
    invoices = open_star(spark, location).invoices(columns, filters)
    return invoices.withColumn("delivery_method", _delivery_method_label())


def _delivery_method_label() -> Column:
    return F.coalesce("delivery_method", F.lit(NO_DELIVERY_METHOD))
