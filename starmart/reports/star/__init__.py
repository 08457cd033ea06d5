"""Star schema query layer for all reports: filtered facts joined to their current dimensions.

The invoice star contains invoices with a non-null date and a matching customer and delivery city.
The sales star contains the lines of those invoices that also have a matching stock item and
salesperson, so totals can differ between the two.

Reports request specific columns, and only the joins needed for those columns are run. Both stars
expose ``invoiceid``, ``invoicedate``, ``year``, ``month``, ``customerkey``, ``customer``,
``category``, ``city``, ``country``, ``salesterritory``, ``salesperson`` and ``issalesperson``.
Sales add ``saleskey``, ``productkey``, ``product``, ``brand`` and the line measures. Invoices add
``delivery_method``, ``invoiceamount``, ``paymentdelay_days`` and ``outstandingbalance``.
"""

from pyspark.sql import SparkSession

from starmart.plans.model import SALES_FACT
from starmart.reports.star.base import StarSchema
from starmart.reports.star.gold import GoldStar
from starmart.reports.star.source import SourceStar
from starmart.reports.star.summaries import SummaryStar, has_fresh_summaries
from starmart.sources.archive import ExtractArchive
from starmart.sources.warehouse import Warehouse

StarLocation = str | StarSchema


def open_star(spark: SparkSession, location: StarLocation) -> StarSchema:
    """Open the fastest backend at ``location``: summaries, gold tables or an extract archive."""
    if isinstance(location, StarSchema):
        return location
    warehouse = Warehouse(spark, location)
    if not warehouse.exists(SALES_FACT.table):
        return SourceStar(spark, ExtractArchive(spark, location))
    return (
        SummaryStar(warehouse)
        if has_fresh_summaries(warehouse)
        else GoldStar(warehouse)
    )
