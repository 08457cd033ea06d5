"""Star schema backend that reads the warehouse's gold tables."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import build_sum_aggregates
from starmart.operators.columns import combine_summaries
from starmart.operators.dimensions import open_rows
from starmart.operators.joins import join_many_to_one
from starmart.plans import model
from starmart.plans.model import (
    INVOICE_FACT,
    PRODUCT_ROLE,
    SALES_FACT,
    Fact,
    DimensionRole,
)
from starmart.reports.filters import NO_FILTERS, Filters
from starmart.reports.star.base import (
    ATTRIBUTE_ALIASES,
    StarSchema,
    invoice_aggregates,
    requires_line_grain,
    line_aggregates,
    select_report_attributes,
)
from starmart.sources.warehouse import Warehouse

# A fact row is included only if it matches a current dimension row in each of these roles.
_REQUIRED_ROLES = {
    SALES_FACT: SALES_FACT.roles,
    INVOICE_FACT: (model.CUSTOMER_ROLE, model.LOCATION_ROLE),
}


class GoldStar(StarSchema):
    """Reads the gold fact tables and joins them to the current rows of their dimensions."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def sales(self, columns: Sequence[str], filters: Filters = NO_FILTERS) -> DataFrame:
        return _FactQuery(self._warehouse, SALES_FACT, columns, filters).rows()

    def invoices(
        self, columns: Sequence[str], filters: Filters = NO_FILTERS
    ) -> DataFrame:
        return _FactQuery(self._warehouse, INVOICE_FACT, columns, filters).rows()

    def sales_headline(self, filters: Filters = NO_FILTERS) -> DataFrame:
        # Two distinct counts in one aggregation would expand every row threefold, which costs
        # more than two column-pruned scans.
        aggregates = build_sum_aggregates(
            money=["revenue", "profit"], counts=["quantity", "lines"]
        )
        customer_totals = self.sales_totals(["customerkey"], filters)
        product_totals = self.sales_totals(["productkey"], filters)
        return combine_summaries(
            customer_totals.agg(*aggregates, F.count("*").alias("active_customers")),
            product_totals.agg(F.count("*").alias("products_sold")),
        )

    def filter_values(self) -> dict[str, DataFrame]:
        warehouse = self._warehouse
        date_keys = warehouse.read(SALES_FACT.table).select("datekey").distinct()
        return {
            "year": _with_date_parts(date_keys).select("year"),
            "category": _read_dimension(warehouse, model.CUSTOMER_ROLE).select(
                "category"
            ),
            "territory": _read_dimension(warehouse, model.LOCATION_ROLE).select(
                "salesterritory"
            ),
            "delivery_method": _read_dimension(
                warehouse, model.DELIVERY_METHOD_ROLE
            ).select("delivery_method"),
        }

    def _partial_sales_totals(self, by: Sequence[str], filters: Filters) -> DataFrame:
        aggregates = [
            *line_aggregates(),
            F.count_distinct("invoiceid").alias("invoices"),
        ]
        return _FactQuery(self._warehouse, SALES_FACT, by, filters).totals(aggregates)

    def _partial_invoice_totals(self, by: Sequence[str], filters: Filters) -> DataFrame:
        return _FactQuery(self._warehouse, INVOICE_FACT, by, filters).totals(
            invoice_aggregates()
        )


class _FactQuery:
    """Queries ``columns`` from a fact table using only the necessary dimension joins.

    A dimension is joined if it supplies a requested column, is filtered, or is required and has
    changed since the fact was loaded. For an unchanged dimension, every non-null foreign key
    references a current row, so a null check can replace the join.
    """

    def __init__(
        self, warehouse: Warehouse, fact: Fact, columns: Sequence[str], filters: Filters
    ) -> None:
        self._warehouse = warehouse
        self._fact = fact
        self._columns = columns
        self._filters = filters
        self._required = _REQUIRED_ROLES[fact]
        unchanged_tables = warehouse.unchanged_inputs(fact.table)
        changed_roles = [
            role
            for role in self._required
            if role.dimension.table not in unchanged_tables
        ]
        referenced_cols = {*columns, *filters.active_lists()}
        self._roles = [
            role
            for role in fact.roles
            if role in changed_roles or _requested_attributes(role, referenced_cols)
        ]

    def rows(self) -> DataFrame:
        """Return the requested columns for each fact row."""
        return self._joined(self._facts(), self._roles).select(*self._columns)

    def totals(self, aggregates: Sequence[Column]) -> DataFrame:
        """Compute ``aggregates`` by the keys of the requested columns, then add those columns.

        Few lines share both a product and a customer, so grouping by both would barely reduce the
        row count. Only one set of joins is therefore deferred until after aggregation: the product
        dimension when grouping by product, and the other dimensions otherwise.
        """
        by_product = requires_line_grain(self._columns)
        deferred_roles = [
            role for role in self._roles if (role == PRODUCT_ROLE) == by_product
        ]
        df = self._joined(
            self._facts(), [role for role in self._roles if role not in deferred_roles]
        )
        group_keys = {
            *[role.key for role in deferred_roles],
            *set(self._columns).intersection(df.columns),
        }
        return self._joined(
            df.groupBy(*sorted(group_keys)).agg(*aggregates), deferred_roles
        )

    def _facts(self) -> DataFrame:
        years = self._filters.years
        df = self._warehouse.read(
            self._fact.table, years and F.col(model.YEAR).between(*years)
        )
        required_keys = ["datekey", *[role.key for role in self._required]]
        df = df.where(" AND ".join(f"{key} IS NOT NULL" for key in required_keys))
        if years:
            start_year, end_year = years
            df = df.where(
                F.col("datekey").between(start_year * 10_000, end_year * 10_000 + 9_999)
            )
        return _with_date_parts(df)

    def _joined(self, df: DataFrame, roles: Iterable[DimensionRole]) -> DataFrame:
        for role in roles:
            dim_df = _read_dimension(self._warehouse, role)
            filter_cols = _requested_attributes(role, self._filters.active_lists())
            for column in filter_cols:
                dim_df = dim_df.where(self._filters.keeps(column))
            dim_df = dim_df.select(
                role.key, *_requested_attributes(role, self._columns)
            )
            how = "inner" if filter_cols or role in self._required else "left"
            df = join_many_to_one(df, dim_df, role.key, how)
        return df


def _requested_attributes(role: DimensionRole, columns: Collection[str]) -> list[str]:
    return [alias for alias in ATTRIBUTE_ALIASES.get(role, ()) if alias in columns]


def _read_dimension(warehouse: Warehouse, role: DimensionRole) -> DataFrame:
    dim_df = open_rows(warehouse.read(role.dimension.table))
    return select_report_attributes(
        dim_df, role, F.col(role.dimension.spec.surrogate_key).alias(role.key)
    )


def _with_date_parts(df: DataFrame) -> DataFrame:
    """Derive the year, month and date from ``datekey`` to avoid joining the date dimension."""
    year_expr = "int(datekey div 10000)"
    month_expr = "int(datekey div 100 % 100)"
    date_expr = f"make_date({year_expr}, {month_expr}, datekey % 100)"
    return df.selectExpr(
        "*",
        f"{year_expr} AS year",
        f"{month_expr} AS month",
        f"{date_expr} AS invoicedate",
    )
