"""Pre-aggregated sales tables that let reports on a very large warehouse skip the fact table scan.

Every summary is grouped by the three filter columns, so it supports any combination of filters.
Summaries are optional, and are ignored as soon as one of their input tables has been reloaded.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.model import SALES_FACT
from starmart.reports.filters import Filters
from starmart.reports.star.gold import GoldStar
from starmart.session import SMALL_SCAN_CONF, cap_size_settings, map_concurrently
from starmart.sources.warehouse import GOLD, Table, Warehouse

_FILTER_COLUMNS = ("year", "category", "salesterritory")
_CUSTOMER_COLUMNS = ("customerkey", "customer")
_SALESPERSON_COLUMNS = ("salesperson", "issalesperson")

# Grouping columns of the two base summaries. Each requires one scan of the line-level fact table.
_BASE_SUMMARIES = {
    Table(GOLD, "sales_by_product"): (
        *_FILTER_COLUMNS,
        "productkey",
        "product",
        "brand",
    ),
    Table(GOLD, "sales_by_account"): (
        *_FILTER_COLUMNS,
        "month",
        "country",
        *_CUSTOMER_COLUMNS,
        *_SALESPERSON_COLUMNS,
    ),
}
# Grouping columns of the rollups of sales_by_account. sales_by_month does not grow with sales volume.
_ROLLUP_SUMMARIES = {
    Table(GOLD, "sales_by_month"): (*_FILTER_COLUMNS, "month", "country"),
    Table(GOLD, "sales_by_salesperson"): (*_FILTER_COLUMNS, *_SALESPERSON_COLUMNS),
    Table(GOLD, "sales_by_customer"): (*_FILTER_COLUMNS, *_CUSTOMER_COLUMNS),
}
SUMMARIES = {**_ROLLUP_SUMMARIES, **_BASE_SUMMARIES}

_INPUT_TABLES = {SALES_FACT.table, *SALES_FACT.dimension_tables}

# The finest-grained summaries have almost one group per fact row, and tasks hold groups in memory.
_SMALL_PARTITION_CONF = {
    **SMALL_SCAN_CONF,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}


def rebuild_summaries(warehouse: Warehouse) -> None:
    """Rebuild all summary tables from the current gold tables."""

    def write_summary(star: GoldStar, table: Table) -> None:
        warehouse.replace(
            table, star.sales_totals(SUMMARIES[table]), built_from=_INPUT_TABLES
        )

    spark = warehouse.spark
    with cap_size_settings(spark, _SMALL_PARTITION_CONF):
        map_concurrently(
            spark, partial(write_summary, GoldStar(warehouse)), _BASE_SUMMARIES
        )
        map_concurrently(
            spark,
            partial(write_summary, SummaryStar(warehouse, _BASE_SUMMARIES)),
            _ROLLUP_SUMMARIES,
        )


def has_fresh_summaries(warehouse: Warehouse) -> bool:
    """Whether all summaries exist and none of the tables behind them has been replaced since."""
    all_exist = all(warehouse.exists(table) for table in SUMMARIES)
    return all_exist and warehouse.unchanged_inputs(*SUMMARIES) == _INPUT_TABLES


class SummaryStar(GoldStar):
    """Reads sales totals from the first summary with the required columns, else the fact table."""

    def __init__(
        self, warehouse: Warehouse, summaries: Iterable[Table] = SUMMARIES
    ) -> None:
        super().__init__(warehouse)
        self._summaries = list(summaries)

    def _partial_sales_totals(
        self, group_by: Sequence[str], filters: Filters
    ) -> DataFrame:
        candidates = [
            table for table in self._summaries if set(group_by) <= set(SUMMARIES[table])
        ]
        if not candidates:
            return super()._partial_sales_totals(group_by, filters)
        totals_df = self._warehouse.read(candidates[0])
        if filters.years:
            totals_df = totals_df.where(F.col("year").between(*filters.years))
        return totals_df.where(
            filters.keeps("category") & filters.keeps("salesterritory")
        )
