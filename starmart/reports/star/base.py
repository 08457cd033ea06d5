"""The interface and helpers shared by all star schema backends."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import money_sum, build_sum_aggregates
from starmart.plans import model
from starmart.plans.model import DimensionRole
from starmart.reports.filters import NO_FILTERS, Filters

# For each dimension role, maps report column names to the underlying dimension attributes.
ATTRIBUTE_ALIASES = {
    model.CUSTOMER_ROLE: {"customer": "customername", "category": "category"},
    model.LOCATION_ROLE: {
        "city": "city",
        "country": "country",
        "salesterritory": "salesterritory",
    },
    model.PRODUCT_ROLE: {"product": "stockitemname", "brand": "brand"},
    model.SALESPERSON_ROLE: {
        "salesperson": "fullname",
        "issalesperson": "issalesperson",
    },
    model.DELIVERY_METHOD_ROLE: {"delivery_method": "deliverymethodname"},
}


class StarSchema(ABC):
    """Row-level and aggregate queries over the sales and invoice stars.

    Aggregate queries pre-aggregate facts by key before joining the dimension that supplies the
    grouping columns. This avoids join skew by reducing a hot customer or product to a few rows.
    """

    @abstractmethod
    def sales(self, columns: Sequence[str], filters: Filters = NO_FILTERS) -> DataFrame:
        """Return the requested ``columns`` for each sales line."""

    @abstractmethod
    def invoices(
        self, columns: Sequence[str], filters: Filters = NO_FILTERS
    ) -> DataFrame:
        """Return the requested ``columns`` for each invoice."""

    @abstractmethod
    def filter_values(self) -> dict[str, DataFrame]:
        """Return one column of possible values per filter, which may have duplicates and nulls."""

    def sales_totals(
        self, by: Sequence[str], filters: Filters = NO_FILTERS
    ) -> DataFrame:
        """Return ``lines`` and the nullable sums ``revenue``, ``profit`` and ``quantity`` per group.

        An ``invoices`` count is included unless ``by`` contains a product column.
        """
        count_cols = (
            ["quantity", "lines"]
            if requires_line_grain(by)
            else ["quantity", "lines", "invoices"]
        )
        partial_totals = self._partial_sales_totals(by, filters)
        return partial_totals.groupBy(*by).agg(
            *build_sum_aggregates(money=["revenue", "profit"], counts=count_cols)
        )

    @abstractmethod
    def sales_headline(self, filters: Filters = NO_FILTERS) -> DataFrame:
        """Return one row of sales totals, including ``active_customers`` and ``products_sold``."""

    def invoice_totals(
        self, by: Sequence[str], filters: Filters = NO_FILTERS
    ) -> DataFrame:
        """Return ``invoices`` and the sums ``invoiced``, ``outstanding``, ``delay_days`` per group.

        ``priced`` counts the invoices with a non-null amount.
        """
        aggregates = build_sum_aggregates(
            ["outstanding", "invoiced"], counts=["invoices", "priced", "delay_days"]
        )
        return self._partial_invoice_totals(by, filters).groupBy(*by).agg(*aggregates)

    @abstractmethod
    def _partial_sales_totals(self, by: Sequence[str], filters: Filters) -> DataFrame:
        """Pre-aggregate sales at the grain of ``by`` or finer, including the ``by`` columns."""

    @abstractmethod
    def _partial_invoice_totals(self, by: Sequence[str], filters: Filters) -> DataFrame:
        """Pre-aggregate invoices at the grain of ``by`` or finer, including the ``by`` columns."""


def requires_line_grain(columns: Sequence[str]) -> bool:
    """Return whether ``columns`` has a product column, which can vary within an invoice."""
    return not {"productkey", *ATTRIBUTE_ALIASES[model.PRODUCT_ROLE]}.isdisjoint(
        columns
    )


def select_report_attributes(
    dim_df: DataFrame, role: DimensionRole, *keys: Column | str
) -> DataFrame:
    """Select ``keys`` and the dimension's attributes, aliased to their report column names."""
    aliased_cols = [
        F.col(attribute).alias(alias)
        for alias, attribute in ATTRIBUTE_ALIASES[role].items()
    ]
    return dim_df.select(*keys, *aliased_cols)


def line_aggregates(counting: str = "*") -> list[Column]:
    """Return additive sales line aggregates. The ``counting`` column must never be null."""
    return [
        money_sum("extendedprice").alias("revenue"),
        money_sum("lineprofit").alias("profit"),
        F.sum("quantity").alias("quantity"),
        F.count(counting).alias("lines"),
    ]


def invoice_aggregates() -> list[Column]:
    """Return additive invoice aggregates."""
    return [
        F.count("*").alias("invoices"),
        F.count("invoiceamount").alias("priced"),
        money_sum("invoiceamount").alias("invoiced"),
        money_sum("outstandingbalance").alias("outstanding"),
        F.sum("paymentdelay_days").alias("delay_days"),
    ]
