"""Customer reports: revenue by customer, and brand mix by customer category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.ordering import top_n_rows
from starmart.operators.summaries import pareto_analysis, rollup_hierarchy
from starmart.reports.filters import NO_FILTERS, Filters
from starmart.reports.ranking import order_by_name, order_by_measure_desc
from starmart.reports.star import StarLocation, open_star

NO_BRAND = "(no brand)"


def customers_ranking(
    spark: SparkSession,
    location: StarLocation,
    filters: Filters = NO_FILTERS,
    n: int = 50,
) -> DataFrame:
    """Return the top ``n`` customers by revenue, with their profit and invoice count."""
    totals = open_star(spark, location).sales_totals(["customer", "category"], filters)
    metrics = totals.select("customer", "category", "revenue", "profit", "invoices")
    return top_n_rows(
        metrics, order_by_measure_desc("revenue", "customer", "category"), n
    )


def customer_pareto(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Rank all customers by revenue, with the cumulative share of the total at each rank."""
    totals = open_star(spark, location).sales_totals(["customer", "category"], filters)
    revenues = totals.select("customer", "category", "revenue")
    return pareto_analysis(
        revenues, "revenue", ties=order_by_name("customer", "category")
    )


def category_brand_mix(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return revenue by customer category and brand, keeping only positive totals for a treemap."""
    mix = _positive_revenue_mix(spark, location, filters)
    return mix.orderBy(*order_by_measure_desc("revenue", "category", "brand"))


def category_brand_rollup(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Roll up the brand mix for a treemap: brand leaves, category subtotals and the grand total."""
    return rollup_hierarchy(
        _positive_revenue_mix(spark, location, filters),
        ["category", "brand"],
        "revenue",
    )


def _positive_revenue_mix(
    spark: SparkSession, location: StarLocation, filters: Filters
) -> DataFrame:
    totals = open_star(spark, location).sales_totals(["category", "brand"], filters)
    brand = F.coalesce("brand", F.lit(NO_BRAND)).alias("brand")
    return totals.where(F.col("revenue") > 0).select("category", brand, "revenue")
