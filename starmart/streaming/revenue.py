"""Incremental monthly revenue aggregation over separate invoice and invoice line streams.

Either side may arrive first and the other may be months late, which rules out a watermarked
stream-stream join. Instead, both sides are stored in narrow state tables, with each row tagged by
the batch it first arrived in. A line is counted in the first batch where both it and its invoice
are available, so each batch adds only its own delta.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.numbers import money_sum, money_sum_or_zero
from starmart.operators.columns import union_all
from starmart.operators.increments import key_range_predicate
from starmart.plans.aggregates import merge_totals
from starmart.plans.bronze import append_new_rows
from starmart.session import run_concurrently
from starmart.sources.warehouse import GOLD, SILVER, Table, Warehouse
from starmart.streaming.batches import FileFeed, start

BATCH_ID = "_batch_id"

# Minimum schemas that the two sources must declare.
INVOICE_SCHEMA = "invoiceid bigint, invoicedate date"
LINE_SCHEMA = """
    invoicelineid bigint, invoiceid bigint, extendedprice decimal(10,2), lineprofit decimal(10,2)
"""

SEEN_INVOICES = Table(SILVER, "streamed_invoices")
STREAMED_LINES = Table(SILVER, "streamed_lines")
MONTHLY_REVENUE = Table(GOLD, "monthly_revenue")


def stream_monthly_revenue(
    warehouse: Warehouse, invoices: FileFeed, lines: FileFeed, every: str | None = None
) -> StreamingQuery:
    """Maintain ``gold.monthly_revenue`` from all lines that match an invoice with a non-null date."""
    spark = warehouse.spark
    invoice_columns = ["invoiceid", "invoicedate"]
    line_columns = ["invoicelineid", "invoiceid", "extendedprice", "lineprofit"]
    combined_df = union_all(
        [
            invoices.stream(spark)
            .where(F.col("invoicedate").isNotNull())
            .select(*invoice_columns),
            lines.stream(spark)
            .where(F.col("invoiceid").isNotNull())
            .select(*line_columns),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_state(
            table: Table, required_column: str, columns: list[str]
        ) -> None:
            filtered_df = batch_df.where(F.col(required_column).isNotNull())
            tagged_df = filtered_df.select(
                *columns, F.lit(batch_id).cast("bigint").alias(BATCH_ID)
            )
            append_new_rows(warehouse, table, tagged_df, key=columns[0])

        run_concurrently(
            spark,
            lambda: append_state(SEEN_INVOICES, "invoicedate", invoice_columns),
            lambda: append_state(STREAMED_LINES, "invoicelineid", line_columns),
        )
        delta_df = batch_share(
            warehouse.read(SEEN_INVOICES), warehouse.read(STREAMED_LINES), batch_id
        )
        merge_totals(warehouse, MONTHLY_REVENUE, delta_df, ["year", "month"], batch_id)

    return start(combined_df, process_batch, warehouse, MONTHLY_REVENUE.name, every)


def batch_share(invoices: DataFrame, lines: DataFrame, batch_id: int) -> DataFrame:
    """Return monthly totals for the lines that are first matched to their invoice in this batch."""
    is_new = F.col(BATCH_ID) == batch_id
    new_invoices = invoices.where(is_new)
    new_lines = lines.where(is_new)
    candidate_invoices, earlier_lines = run_concurrently(
        invoices.sparkSession,
        lambda: invoices.where(key_range_predicate(new_lines, "invoiceid")),
        lambda: lines.where(~is_new & key_range_predicate(new_invoices, "invoiceid")),
    )
    matched_df = union_all(
        [
            _aggregate_by_invoice(new_lines).join(candidate_invoices, "invoiceid"),
            _aggregate_by_invoice(earlier_lines).join(new_invoices, "invoiceid"),
        ]
    )
    invoice_date = F.col("invoicedate")
    return matched_df.groupBy(
        F.year(invoice_date).alias("year"), F.month(invoice_date).alias("month")
    ).agg(
        F.sum("lines").alias("lines"),
        money_sum_or_zero("revenue").alias("revenue"),
        money_sum_or_zero("profit").alias("profit"),
    )


def _aggregate_by_invoice(lines: DataFrame) -> DataFrame:
    return lines.groupBy("invoiceid").agg(
        F.count("*").alias("lines"),
        money_sum("extendedprice").alias("revenue"),
        money_sum("lineprofit").alias("profit"),
    )
