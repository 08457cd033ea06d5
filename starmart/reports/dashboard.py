"""Datasets for the five dashboard pages. Rendering is left to the consumer of the JSON."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.formats import format_integer, format_money
from starmart.functions.numbers import zero_if_null
from starmart.operators.columns import with_label_columns, combine_summaries, union_all
from starmart.reports import customers, finance, operations, sales
from starmart.reports.filters import NO_FILTERS, Filters
from starmart.reports.star import StarLocation, open_star
from starmart.reports.star.summaries import (
    SummaryStar,
    has_fresh_summaries,
    rebuild_summaries,
)
from starmart.session import map_concurrently
from starmart.sources.json_reports import save_report
from starmart.sources.warehouse import Warehouse

Report = Callable[[SparkSession, StarLocation, Filters], DataFrame]

# Formatters for the metrics that pages display as text.
DISPLAY_FORMATS = {
    "revenue": format_money,
    "profit": format_money,
    "avg_invoice": format_money,
    "outstanding": format_money,
    "invoiced": format_money,
    "total_outstanding": format_money,
    "total_invoiced": format_money,
    "invoices": format_integer,
    "qty": format_integer,
    "active_customers": format_integer,
    "products_sold": format_integer,
}


def dashboard_home(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return one row with the eight headline sales and invoice KPIs, plus the gross margin."""
    star = open_star(spark, location)
    kpis = combine_summaries(
        sales.sales_kpis(spark, star, filters),
        finance.invoice_kpis(spark, star, filters),
    )
    return kpis.select(
        "revenue",
        "profit",
        "invoices",
        "avg_invoice",
        "qty",
        "outstanding",
        "active_customers",
        "products_sold",
        "margin_pct",
    )


def sales_overview(
    spark: SparkSession, location: StarLocation, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the totals for all sales pages, one row per ``report`` and group, with no top-N limit.

    A group is identified by ``member`` and ``detail``. If the summaries are fresh, the line-level
    fact is not scanned.
    """
    star = open_star(spark, location)

    def aggregate_by(
        member: str, detail: str | None = None, *extra_columns: str
    ) -> DataFrame:
        group_columns = [name for name in (member, detail, *extra_columns) if name]
        detail_expr = F.col(detail) if detail else F.lit(None)
        labels = {
            "member": F.col(member).cast("string"),
            "detail": detail_expr.cast("string"),
        }
        return star.sales_totals(group_columns, filters).withColumns(labels)

    month = F.date_format(month_start(), "yyyy-MM")
    measures = ["lines", "revenue", "profit", "quantity"]
    reports_with_invoices = {
        "customer": aggregate_by("customer", "category"),
        "salesperson": aggregate_by("salesperson", None, "issalesperson").where(
            "issalesperson = 1"
        ),
    }
    other_reports = {
        "month": aggregate_by("year", None, "month").withColumn("member", month),
        "category_year": aggregate_by("category", "year"),
        "territory": aggregate_by("salesterritory"),
        "country": aggregate_by("country", "salesterritory"),
        "product": aggregate_by("product", "brand"),
        "mix": aggregate_by("category", "brand").where("revenue > 0"),
        "total": star.sales_headline(filters).withColumns(
            {name: zero_if_null(name) for name in measures}
        ),
    }
    reports = reports_with_invoices | {
        name: df.drop("invoices") for name, df in other_reports.items()
    }
    return union_all(
        with_label_columns(df, report=name) for name, df in reports.items()
    ).select(
        "report",
        "member",
        "detail",
        *measures,
        "invoices",
        "active_customers",
        "products_sold",
    )


def filter_options(spark: SparkSession, location: StarLocation) -> DataFrame:
    """Return the distinct options of the four filters, numbered in display order."""
    options = union_all(
        with_label_columns(
            values.toDF("value").select(F.col("value").cast("string")), filter_name=name
        )
        for name, values in open_star(spark, location).filter_values().items()
    )
    year_sort_key = F.when(
        F.col("filter_name") == "year", F.col("value").try_cast("int")
    )
    position = F.row_number().over(
        Window.partitionBy("filter_name").orderBy(year_sort_key, "value")
    )
    return (
        options.where(F.col("value").isNotNull())
        .distinct()
        .withColumn("position", position)
    )


PAGES: dict[str, dict[str, Report]] = {
    "home": {
        "headline": dashboard_home,
        "revenue_by_month": sales.revenue_by_month,
        "filter_options": lambda spark, star, _filters: filter_options(spark, star),
    },
    "sales": {
        "revenue_by_month": sales.revenue_by_month,
        "revenue_by_category_year": sales.revenue_by_category_year,
        "top_products": sales.top_products,
        "revenue_by_territory": sales.revenue_by_territory,
    },
    "customers": {
        "customers_ranking": customers.customers_ranking,
        "category_brand_mix": customers.category_brand_mix,
    },
    "operations": {
        "top_salespeople": operations.top_salespeople,
        "salesperson_performance": operations.salesperson_performance,
    },
    "finance": {
        "receivables_ratio": finance.receivables_ratio,
        "outstanding_by_territory": finance.outstanding_by_territory,
        "outstanding_by_customer": finance.outstanding_by_customer,
    },
}


def refresh_pages(warehouse: Warehouse, filters: Filters = NO_FILTERS) -> DataFrame:
    """Build and save every page's datasets from the gold tables, using one set of filters.

    Stale sales summaries are rebuilt first, so the line-level fact is aggregated twice per load,
    regardless of the number of pages and filter sets. Each dataset is saved as the report
    ``dashboard/<name>``. Returns their rows as JSON, labeled by ``page`` and ``dataset``.
    """
    if not has_fresh_summaries(warehouse):
        rebuild_summaries(warehouse)
    spark = warehouse.spark
    star = SummaryStar(warehouse)
    reports = {name: report for page in PAGES.values() for name, report in page.items()}

    def save_dataset(name: str) -> tuple[str, DataFrame]:
        rows = _with_formatted_columns(reports[name](spark, star, filters))
        return name, save_report(rows, warehouse.report_path(f"dashboard/{name}"))

    saved_datasets = dict(map_concurrently(spark, save_dataset, reports))
    json_record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
        "record"
    )
    return union_all(
        with_label_columns(
            saved_datasets[name].select(json_record), page=page, dataset=name
        )
        for page, datasets in PAGES.items()
        for name in datasets
    )


def _with_formatted_columns(rows: DataFrame) -> DataFrame:
    display_columns = [name for name in rows.columns if name in DISPLAY_FORMATS]
    return rows.select(
        "*",
        *[
            DISPLAY_FORMATS[name](name).alias(f"{name}_text")
            for name in display_columns
        ],
    )
