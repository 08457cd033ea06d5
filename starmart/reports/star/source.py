"""Star schema backend that computes an initial load's result from source without persisting it."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import year_date_range
from starmart.functions.numbers import build_sum_aggregates
from starmart.operators.columns import combine_summaries
from starmart.operators.increments import key_range_predicate
from starmart.operators.joins import join_many_to_one, find_unmatched_keys
from starmart.plans import model, staging
from starmart.plans.state import deduplicate_invoice_lines
from starmart.reports.filters import NO_FILTERS, Filters
from starmart.reports.star.base import (
    ATTRIBUTE_ALIASES,
    StarSchema,
    invoice_aggregates,
    requires_line_grain,
    line_aggregates,
    select_report_attributes,
)
from starmart.session import map_concurrently
from starmart.sources import Source

# Source tables each column requires in addition to invoices, customers and cities.
_SOURCE_TABLES_BY_COLUMN = {
    "category": ("lookups",),
    "delivery_method": ("lookups",),
    "salesterritory": ("stateprovinces",),
    "country": ("stateprovinces", "countries"),
    "salesperson": ("people",),
    "issalesperson": ("people",),
    "invoiceamount": ("invoicelines",),
    "paymentdelay_days": ("customertransactions",),
    "outstandingbalance": ("customertransactions",),
    "saleskey": ("invoicelines", "stockitems", "people"),
}


class SourceStar(StarSchema):
    """Joins the source tables directly, using business keys in place of surrogate keys.

    Invoice-level dimensions are joined to the invoice headers, so the much larger line table is
    joined only to invoices and stock items.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self._spark = spark
        self._source = source

    def sales(self, columns: Sequence[str], filters: Filters = NO_FILTERS) -> DataFrame:
        parts = self._parts(["saleskey", *columns], filters)
        if set(columns).isdisjoint(ATTRIBUTE_ALIASES[model.PRODUCT_ROLE]):
            return parts.of_sales_invoices(parts.stocked_lines()).select(*columns)
        return parts.with_product(parts.of_sales_invoices(parts.lines())).select(
            *columns
        )

    def invoices(
        self, columns: Sequence[str], filters: Filters = NO_FILTERS
    ) -> DataFrame:
        parts = self._parts(columns, filters)
        return parts.with_customer(parts.measured_invoices()).select(*columns)

    def sales_headline(self, filters: Filters = NO_FILTERS) -> DataFrame:
        parts = self._parts(["saleskey"], filters)
        sales = parts.of_sales_invoices(parts.stocked_lines())
        sum_aggs = build_sum_aggregates(
            money=["revenue", "profit"], counts=["quantity", "lines"]
        )
        # Two distinct counts in one aggregation would expand every line threefold. These two
        # aggregations read the same columns, so Spark reuses one shuffle of the lines for both.
        line_aggs = line_aggregates(counting="productkey")
        customer_totals = sales.groupBy("customerkey").agg(*line_aggs)
        product_totals = sales.groupBy("productkey").agg(*line_aggs)
        return combine_summaries(
            customer_totals.agg(*sum_aggs, F.count("*").alias("active_customers")),
            product_totals.agg(*sum_aggs, F.count("*").alias("products_sold")),
        )

    def filter_values(self) -> dict[str, DataFrame]:
        parts = self._parts(["category", "salesterritory", "invoiceamount"], NO_FILTERS)
        tables = parts.tables
        invoice_ids_with_lines = tables["invoicelines"].select("invoiceid").distinct()
        customers = staging.stage_customers(tables["customers"], tables["lookups"])
        locations = staging.stage_locations(
            tables["cities"], tables["stateprovinces"], None
        )
        delivery_methods = staging.stage_list(tables["lookups"], "deliverymethods")
        return {
            "year": parts.dated_invoices()
            .join(invoice_ids_with_lines, "invoiceid")
            .select("year"),
            "category": customers.select("category"),
            "territory": locations.select("salesterritory"),
            "delivery_method": delivery_methods.select("deliverymethodname"),
        }

    def _partial_sales_totals(self, by: Sequence[str], filters: Filters) -> DataFrame:
        parts = self._parts(["saleskey", *by], filters)
        if requires_line_grain(by):
            lines = parts.of_sales_invoices(parts.lines())
            return parts.with_product(
                _group_by_dimension_key(lines, "productkey", by).agg(*line_aggregates())
            )
        per_invoice = (
            deduplicate_invoice_lines(parts.stocked_lines())
            .groupBy("invoiceid")
            .agg(*line_aggregates())
        )
        # Both sides are unique on invoiceid and partitioned by it, so this join adds no shuffle.
        invoices = parts.with_salesperson(
            per_invoice.join(parts.dated_invoices(), "invoiceid")
        )
        sum_aggs = build_sum_aggregates(
            money=["revenue", "profit"], counts=["quantity", "lines"]
        )
        totals = _group_by_dimension_key(invoices, "customerkey", by).agg(
            *sum_aggs, F.count("*").alias("invoices")
        )
        return parts.with_customer(totals)

    def _partial_invoice_totals(self, by: Sequence[str], filters: Filters) -> DataFrame:
        parts = self._parts([*by, *staging.INVOICE_MEASURES], filters)
        totals = _group_by_dimension_key(
            parts.measured_invoices(), "customerkey", by
        ).agg(*invoice_aggregates())
        return parts.with_customer(totals)

    def _parts(self, columns: Iterable[str], filters: Filters) -> "_Parts":
        referenced_cols = {*columns, *filters.active_lists()}
        extra_tables = {
            table
            for column in referenced_cols
            for table in _SOURCE_TABLES_BY_COLUMN.get(column, ())
        }
        if not self._source.has("customertransactions"):
            extra_tables.discard("customertransactions")
        table_names = ["invoices", "customers", "cities", *extra_tables]
        tables = map_concurrently(self._spark, self._source.read, table_names)
        return _Parts(
            dict(zip(table_names, tables, strict=True)), referenced_cols, filters
        )


@dataclass(frozen=True)
class _Parts:
    """Building blocks of a star query, using only the ``tables`` the ``wanted`` columns require."""

    tables: dict[str, DataFrame]
    wanted: set[str]
    filters: Filters

    def lines(self) -> DataFrame:
        """Return raw lines, including duplicates, in the invoice ID range of the selected years."""
        lines = self.tables["invoicelines"]
        if self.filters.years:
            lines = lines.where(
                key_range_predicate(self._of_the_chosen_years(), "invoiceid")
            )
        key_cols = {
            "saleskey": F.col("invoicelineid"),
            "productkey": F.col("stockitemid"),
        }
        return lines.withColumns(key_cols)

    def dated_invoices(self) -> DataFrame:
        """Return deduplicated invoices for the selected years, with year and month columns."""
        date_col = "invoicedate"
        deduplicated = self._of_the_chosen_years().dropDuplicates(["invoiceid"])
        invoices = deduplicated.withColumns(
            {"year": F.year(date_col), "month": F.month(date_col)}
        )
        return invoices.withColumnRenamed("customerid", "customerkey")

    def _of_the_chosen_years(self) -> DataFrame:
        invoice_date = F.col("invoicedate")
        years = self.filters.years
        date_predicate = (
            invoice_date.between(*year_date_range(*years))
            if years
            else invoice_date.isNotNull()
        )
        return staging.select_invoice_headers(self.tables["invoices"]).where(
            date_predicate
        )

    def measured_invoices(self) -> DataFrame:
        """Return ``dated_invoices`` with all requested columns except customer and location ones."""
        invoices = self.dated_invoices()
        if "invoicelines" in self.tables:
            invoices = staging.with_invoice_amount(
                invoices, deduplicate_invoice_lines(self.lines())
            )
        invoices = staging.with_settlement(
            invoices, self.tables.get("customertransactions")
        )
        if "delivery_method" in self.wanted:
            staged_methods = staging.stage_list(
                self.tables["lookups"], "deliverymethods"
            )
            delivery_methods = select_report_attributes(
                staged_methods, model.DELIVERY_METHOD_ROLE, "deliverymethodid"
            )
            invoices = join_many_to_one(invoices, delivery_methods, "deliverymethodid")
            invoices = invoices.where(self.filters.keeps("delivery_method"))
        return (
            self.with_salesperson(invoices, "left")
            if "people" in self.tables
            else invoices
        )

    def stocked_lines(self) -> DataFrame:
        """Return ``lines`` with a matching stock item, without shuffling them by product."""
        lines = self.lines()
        unmatched_keys = find_unmatched_keys(
            lines, self.tables["stockitems"], "stockitemid"
        )
        return join_many_to_one(
            lines.dropna(subset="stockitemid"),
            unmatched_keys,
            "stockitemid",
            "left_anti",
        )

    def of_sales_invoices(self, lines: DataFrame) -> DataFrame:
        """Deduplicate ``lines`` and inner join them to the invoices included in the sales star."""
        invoices = self.with_salesperson(self.with_customer(self.dated_invoices()))
        return join_many_to_one(
            deduplicate_invoice_lines(lines), invoices, "invoiceid", "inner"
        )

    def with_product(self, df: DataFrame) -> DataFrame:
        """Add product attributes, dropping rows without a matching stock item."""
        stock_items = staging.stage_products(self.tables["stockitems"])
        products = select_report_attributes(
            stock_items, model.PRODUCT_ROLE, F.col("stockitemid").alias("productkey")
        )
        return join_many_to_one(df, products, "productkey", "inner")

    def with_salesperson(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the salesperson's name and ``issalesperson`` flag."""
        employees = staging.stage_employees(self.tables["people"])
        salespeople = select_report_attributes(
            employees,
            model.SALESPERSON_ROLE,
            F.col("personid").alias("salespersonpersonid"),
        )
        return join_many_to_one(df, salespeople, "salespersonpersonid", how)

    def with_customer(self, df: DataFrame) -> DataFrame:
        """Add customer and delivery city attributes, dropping unmatched or filtered-out rows."""
        tables = self.tables
        lookups = tables["lookups"] if "category" in self.wanted else None
        customers = select_report_attributes(
            staging.stage_customers(tables["customers"], lookups),
            model.CUSTOMER_ROLE,
            F.col("customerid").alias("customerkey"),
            F.col("deliverycityid").alias("locationid"),
        )
        locations = staging.stage_locations(
            tables["cities"], tables.get("stateprovinces"), tables.get("countries")
        )
        cities = select_report_attributes(locations, model.LOCATION_ROLE, "locationid")
        predicate = self.filters.keeps("category") & self.filters.keeps(
            "salesterritory"
        )
        customers_with_location = join_many_to_one(
            customers, cities, "locationid", "inner"
        ).where(predicate)
        return join_many_to_one(df, customers_with_location, "customerkey", "inner")


def _group_by_dimension_key(df: DataFrame, key: str, by: Sequence[str]) -> GroupedData:
    """Group by a dimension key and any ``by`` columns already present in ``df``."""
    return df.groupBy(*sorted({key, *set(by).intersection(df.columns)}))
