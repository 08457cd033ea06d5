"""History of outstanding customer balances and their movements between consecutive extracts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import money_sum_or_zero, zero_if_null
from starmart.session import create_literal_df
from starmart.sources.archive import EXTRACTED_AT
from starmart.sources.warehouse import GOLD, Table, Warehouse

BALANCE_HISTORY = Table(GOLD, "balance_history")


def append_balance_history(
    warehouse: Warehouse, extracts: DataFrame, extract_times: Sequence[datetime]
) -> None:
    """Append balance movements for the unioned transaction ``extracts`` not yet in the history."""
    loaded_times = set()
    if warehouse.exists(BALANCE_HISTORY):
        existing = warehouse.read(BALANCE_HISTORY).select("as_of").distinct()
        loaded_times = {row.as_of for row in existing.collect()}
    intervals = [
        (start, end)
        for start, end in zip([None, *extract_times], extract_times)
        if end not in loaded_times
    ]
    if intervals or not loaded_times:
        warehouse.append(
            BALANCE_HISTORY, compute_balance_movements(extracts, intervals)
        )


def compute_balance_movements(
    extracts: DataFrame, intervals: Sequence[tuple[datetime | None, datetime]]
) -> DataFrame:
    """Compute each customer's balance movements for each interval between two extracts.

    Each row satisfies opening + added + changed - removed = closing. A reassigned transaction is
    removed from one customer and added to the other. All intervals share one scan and one shuffle
    of the transactions; the broadcast table has two rows per interval.
    """
    endpoints = create_literal_df(
        extracts.sparkSession,
        [
            (extracted_at, end, extracted_at == end)
            for start, end in intervals
            for extracted_at in (start, end)
        ],
        f"{EXTRACTED_AT} timestamp_ntz, as_of timestamp_ntz, is_present boolean",
    )
    balance = zero_if_null("outstandingbalance")
    is_current = F.col("is_present")
    return (
        extracts.join(F.broadcast(endpoints), EXTRACTED_AT)
        .groupBy("as_of", "customerid", "customertransactionid")
        .agg(
            F.max(F.when(~is_current, balance)).alias("earlier"),
            F.max(F.when(is_current, balance)).alias("present"),
        )
        .groupBy("as_of", "customerid")
        .agg(
            money_sum_or_zero("earlier").alias("opening"),
            money_sum_or_zero("if(earlier IS NULL, present, 0)").alias("added"),
            money_sum_or_zero("present - earlier").alias("changed"),
            money_sum_or_zero("if(present IS NULL, earlier, 0)").alias("removed"),
            money_sum_or_zero("present").alias("closing"),
        )
    )
