"""Sales reports by period, product and geography."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.numbers import money_sum, zero_if_null, percent
from starmart.operators.columns import union_all
from starmart.operators.ordering import top_n_rows, top_n_rows_per_group
from starmart.operators.summaries import seasonal_forecast, with_stacked_bounds
from starmart.reports.filters import NO_FILTERS, Filters
from starmart.reports.ranking import order_by_name, order_by_measure_desc
from starmart.reports.star import StarLocation, open_star
from starmart.session import create_literal_df

# 2^14 registers per HyperLogLog sketch keep the standard error of distinct counts below 1%.
SKETCH_PRECISION = 14

SALES_LINE_COLUMNS = (
    "saleskey",
    "invoiceid",
    "invoicedate",
    "customer",
    "category",
    "city",
    "country",
    "salesterritory",
    "product",
    "brand",
    "salesperson",
    "quantity",
    "extendedprice",
    "lineprofit",
)


def sales_lines(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return sales lines with their customer, location, product and salesperson attributes."""
    return open_star(spark, location).sales(SALES_LINE_COLUMNS, filters)


def sales_kpis(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return one row of sales totals and gross margin, all zero if there are no sales."""
    totals = open_star(spark, location).sales_headline(filters)
    return totals.select(
        zero_if_null("revenue").alias("revenue"),
        zero_if_null("profit").alias("profit"),
        zero_if_null("quantity").alias("qty"),
        "active_customers",
        "products_sold",
        zero_if_null("lines").alias("lines"),
        zero_if_null(percent("profit", "revenue")).alias("margin_pct"),
    )


def revenue_by_month(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return revenue and profit for each month with sales, in chronological order."""
    totals = open_star(spark, location).sales_totals(["year", "month"], filters)
    monthly = totals.select(
        "year", "month", "revenue", "profit", month_start().alias("period")
    )
    return monthly.orderBy("year", "month")


def revenue_by_category_year(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return revenue by year and customer category, with bounds for a stacked chart."""
    totals = open_star(spark, location).sales_totals(["year", "category"], filters)
    stack_order = order_by_name("category")
    stacked = with_stacked_bounds(
        totals.select("year", "category", "revenue"), "year", stack_order, "revenue"
    )
    return stacked.orderBy("year", *stack_order)


def top_products(
    spark: SparkSession,
    location: StarLocation,
    filters: Filters = NO_FILTERS,
    n: int = 20,
) -> DataFrame:
    """Return the top ``n`` products by revenue."""
    totals = open_star(spark, location).sales_totals(["product", "brand"], filters)
    return top_n_rows(
        totals.drop("lines"), order_by_measure_desc("revenue", "product", "brand"), n
    )


def top_products_per_period(
    spark: SparkSession,
    location: StarLocation,
    filters: Filters = NO_FILTERS,
    n: int = 20,
) -> DataFrame:
    """Return the top ``n`` products by revenue for each month, quarter and year."""
    star = open_star(spark, location)
    monthly = star.sales_totals(["year", "month", "product", "brand"], filters)
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc(month_start(), grain).alias("period")
        )
        for grain in ("month", "quarter", "year")
    ]
    totals = (
        monthly.where(F.col("revenue").isNotNull())
        .select(F.inline(F.array(*periods)), "product", "brand", "revenue")
        .groupBy("grain", "period", "product", "brand")
        .agg(money_sum("revenue").alias("revenue"))
    )
    sort_order = order_by_measure_desc("revenue", "product", "brand")
    ranked = top_n_rows_per_group(totals, ["period", "grain"], sort_order, n)
    return ranked.select("grain", "period", "position", "product", "brand", "revenue")


def revenue_by_territory(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return revenue and profit by the sales territory of the customer's delivery city."""
    totals = open_star(spark, location).sales_totals(["salesterritory"], filters)
    territories = totals.select("salesterritory", "revenue", "profit")
    return territories.orderBy(*order_by_measure_desc("revenue", "salesterritory"))


def revenue_by_country(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return ranked revenue and profit by country and territory, flagging the top 25 to chart."""
    totals = open_star(spark, location).sales_totals(
        ["country", "salesterritory"], filters
    )
    # An unpartitioned window is safe: there is at most one row per state, regardless of volume.
    rank_window = Window.orderBy(
        *order_by_measure_desc("revenue", "country", "salesterritory")
    )
    is_top_25 = F.col("revenue").isNotNull() & (
        F.count("revenue").over(rank_window) <= 25
    )
    return totals.select(
        F.row_number().over(rank_window).alias("position"),
        "country",
        "salesterritory",
        "revenue",
        "profit",
        is_top_25.alias("top25"),
    )


def revenue_growth(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return year-over-year revenue growth for each customer category and sales territory.

    Growth is null if the previous calendar year had no sales or no positive revenue; earlier years
    are not used as a fallback.
    """
    star = open_star(spark, location)
    totals = star.sales_totals(["year", "category", "salesterritory"], filters)
    yearly = (
        totals.withColumnRenamed("salesterritory", "territory")
        .unpivot(["year", "revenue"], ["category", "territory"], "axis", "member")
        .groupBy("axis", "member", "year")
        .agg(money_sum("revenue").alias("revenue"))
    )
    prev_year_window = (
        Window.partitionBy("axis", "member").orderBy("year").rangeBetween(-1, -1)
    )
    prev_revenue = F.col("previous_revenue")
    return yearly.withColumn(
        "previous_revenue", F.max("revenue").over(prev_year_window)
    ).withColumn(
        "growth_pct",
        F.when(
            prev_revenue > 0, percent(F.col("revenue") - prev_revenue, prev_revenue)
        ),
    )


def revenue_forecast(
    spark: SparkSession,
    location: StarLocation,
    filters: Filters = NO_FILTERS,
    months: int = 12,
) -> DataFrame:
    """Forecast monthly revenue for each territory from its linear trend and seasonality."""
    totals = open_star(spark, location).sales_totals(
        ["salesterritory", "year", "month"], filters
    )
    monthly = totals.withColumn("period", month_start())
    return seasonal_forecast(monthly, "salesterritory", "period", "revenue", months)


def approx_active_customers(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Estimate distinct customers, products and invoices per month, per year and overall.

    HyperLogLog sketches are built once per month and merged for the yearly and grand totals, so an
    ID that appears in several months is counted only once.
    """
    id_col_by_metric = {
        "active_customers": "customerkey",
        "products_sold": "productkey",
        "invoices": "invoiceid",
    }
    sales = open_star(spark, location).sales(
        ["year", "month", *id_col_by_metric.values()], filters
    )
    monthly_sketches = sales.groupBy("year", "month").agg(
        F.count("*").alias("lines"),
        *[
            F.hll_sketch_agg(column, SKETCH_PRECISION).alias(name)
            for name, column in id_col_by_metric.items()
        ],
    )
    rollup_levels = F.expr(
        "stack(3, 'month', year, month, 'year', year, null, 'total', null, null)"
    )
    sketches_by_level = monthly_sketches.select(
        rollup_levels.alias("level", "year", "month"), "lines", *id_col_by_metric
    )
    default_total = create_literal_df(
        spark, [("total", 0)], "level string, lines bigint"
    )
    return (
        union_all([sketches_by_level, default_total])
        .groupBy("level", "year", "month")
        .agg(
            F.sum("lines").alias("lines"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_col_by_metric
            ],
        )
    )
