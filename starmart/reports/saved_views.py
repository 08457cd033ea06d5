"""Reports with preset filters. Passing ``filters`` replaces the preset."""

from pyspark.sql import DataFrame, SparkSession

from starmart.reports.filters import Filters
from starmart.reports.finance import invoice_kpis, invoice_list
from starmart.reports.sales import sales_kpis, sales_lines
from starmart.reports.star import StarLocation

SMALL_SHOPS_IN_CORE_TERRITORIES = Filters(
    years=(2022, 2023),
    categories=("Corner Shop", "Cash | Carry"),
    territories=("Amber Coast", "Lake Belt", "High Moors"),
)
RECENT_RETAIL = Filters(
    years=(2023, 2024), categories=("Corner Shop", "Garden Centre", "Cash | Carry")
)
VAN_AND_RAIL = Filters(
    years=(2022, 2024), delivery_methods=("Own Van", "Night Van", "Rail Pallet")
)
RECENT_WATERSIDE = Filters(
    years=(2023, 2024), territories=("Amber Coast", "Lake Belt", "Twin Rivers")
)
WATERSIDE_RETAIL = Filters(
    years=(2022, 2024),
    categories=RECENT_RETAIL.categories,
    territories=RECENT_WATERSIDE.territories,
)


def star_sales_filtered(
    spark: SparkSession,
    location: StarLocation,
    filters: Filters = SMALL_SHOPS_IN_CORE_TERRITORIES,
) -> DataFrame:
    """Return sales lines for small shops in the three core territories in 2022 and 2023."""
    return sales_lines(spark, location, filters)


def kpis_sales(
    spark: SparkSession, location: StarLocation, filters: Filters = RECENT_RETAIL
) -> DataFrame:
    """Return sales KPIs for the retail categories in 2023 and 2024."""
    return sales_kpis(spark, location, filters)


def star_invoices_filtered(
    spark: SparkSession, location: StarLocation, filters: Filters = VAN_AND_RAIL
) -> DataFrame:
    """Return invoices for van or rail deliveries from 2022 to 2024."""
    return invoice_list(spark, location, filters)


def kpis_invoices(
    spark: SparkSession, location: StarLocation, filters: Filters = RECENT_WATERSIDE
) -> DataFrame:
    """Return invoice KPIs for the coast, lake and river territories in 2023 and 2024."""
    return invoice_kpis(spark, location, filters)
