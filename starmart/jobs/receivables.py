"""Receivables jobs: balances, billing groups, payment breakdowns and payment delay prediction."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal
from starmart.functions.numbers import MONEY_TOTAL_TYPE, money_sum_or_zero, zero_if_null
from starmart.jobs.common import open_target_warehouse
from starmart.operators.hierarchy import find_root_nodes
from starmart.operators.joins import join_many_to_one, with_group_total
from starmart.plans.balances import BALANCE_HISTORY, append_balance_history
from starmart.plans.staging import aggregate_settlements, stage_list
from starmart.plans.state import ArchiveState
from starmart.session import checkpoint, checkpoint_and_measure, create_literal_df
from starmart.sources.archive import ExtractArchive
from starmart.sources.json_reports import save_report

log = logging.getLogger(__name__)

# Weight of the parent group's delay when smoothing a group's median, as a pseudo-count of invoices.
PRIOR_WEIGHT = 1


def receivables_rollforward(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load and return each customer's balance and balance movements as of each extract."""
    archive = ExtractArchive(spark, folder)
    warehouse = open_target_warehouse(spark, target)
    table_name = "customertransactions"
    append_balance_history(
        warehouse, archive.stored(table_name), archive.run_times(table_name)
    )
    return warehouse.read(BALANCE_HISTORY)


def payments_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customer transactions by year, payment method and transaction type."""
    archive = ExtractArchive(spark, folder).prefetch("customertransactions", "lookups")
    lookups = archive.read("lookups")
    transactions = archive.read("customertransactions")
    transactions = join_many_to_one(
        transactions, stage_list(lookups, "paymentmethods"), "paymentmethodid"
    )
    transactions = join_many_to_one(
        transactions, stage_list(lookups, "transactiontypes"), "transactiontypeid"
    )
    return transactions.groupBy(
        F.year("transactiondate").alias("year"),
        F.col("paymentmethodname").alias("payment_method"),
        F.col("transactiontypename").alias("transaction_type"),
    ).agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col("finalizationdate").isNull()).alias("open_transactions"),
        F.count_distinct("customerid").alias("customers"),
        money_sum_or_zero("transactionamount").alias("amount"),
        money_sum_or_zero("outstandingbalance").alias("outstanding"),
    )


def billing_group_receivables(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's balance, the root of its bill-to hierarchy and the group's total."""
    archive = ExtractArchive(spark, folder).prefetch(
        "customers", "customertransactions"
    )
    customer_roots = find_root_nodes(
        archive.read("customers"), "customerid", "billtocustomerid"
    )
    balances = (
        archive.read("customertransactions")
        .groupBy("customerid")
        .agg(money_sum_or_zero("outstandingbalance").alias("outstanding"))
    )
    customers = customer_roots.join(balances, "customerid", "left").select(
        "customerid",
        F.col("head").alias("head_customerid"),
        F.col("depth").cast("int"),
        zero_if_null("outstanding").alias("outstanding"),
    )
    customers_with_totals = with_group_total(
        checkpoint(customers),
        "head_customerid",
        "outstanding",
        "total",
        spread_by="customerid",
    )
    group_total = F.col("total").cast(MONEY_TOTAL_TYPE).alias("group_outstanding")
    return customers_with_totals.select(*customers.columns, group_total)


@dataclass(frozen=True)
class DelayModel:
    """Median payment delays overall, by payment terms and by customer.

    The median minimizes absolute error but is noisy for small samples. Each median is therefore
    shrunk toward its parent group's estimate, which is also the fallback for unseen customers.
    """

    overall: float
    by_terms: DataFrame
    by_customer: DataFrame

    @classmethod
    def fit(cls, settled_invoices: DataFrame) -> "DelayModel":
        """Fit the model on invoices with ``customerid``, ``paymentdays`` and ``actual_delay``.

        Delays are pre-aggregated into counts, so each median needs one entry per distinct delay.
        """
        delay_counts = checkpoint(
            settled_invoices.groupBy(
                "customerid", "paymentdays", "actual_delay"
            ).count()
        )
        median = F.percentile("actual_delay", 0.5, F.col("count"))

        def compute_group_medians(group_column: str, output_column: str) -> DataFrame:
            group_stats = F.struct(median.alias("median"), F.sum("count").alias("n"))
            return delay_counts.groupBy(group_column).agg(
                group_stats.alias(output_column)
            )

        overall = delay_counts.agg(zero_if_null(median)).first()[0]
        return cls(
            overall,
            compute_group_medians("paymentdays", "terms"),
            compute_group_medians("customerid", "customer"),
        )

    def predict(self, invoices: DataFrame) -> DataFrame:
        """Add ``predicted_delay`` and ``baseline_delay`` (the customer's unsmoothed median)."""
        enriched_df = join_many_to_one(invoices, self.by_terms, "paymentdays")
        enriched_df = join_many_to_one(enriched_df, self.by_customer, "customerid")
        overall = F.lit(self.overall)
        return enriched_df.select(
            *invoices.columns,
            _smooth_with_prior(
                F.col("customer"), _smooth_with_prior(F.col("terms"), overall)
            ).alias("predicted_delay"),
            F.coalesce("customer.median", overall).alias("baseline_delay"),
        )


def _smooth_with_prior(evidence: Column, prior: Column) -> Column:
    weighted_sum = evidence["median"] * evidence["n"] + prior * PRIOR_WEIGHT
    return F.coalesce(weighted_sum / (evidence["n"] + PRIOR_WEIGHT), prior)


def payment_delay_model(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Predict payment delays for invoices dated on or after ``cutoff``, training on earlier ones.

    The mean absolute errors of the model and the baseline are computed on the predicted invoices
    that have been settled, then logged and saved as the ``payment_delay_model`` report.
    """
    archive = ExtractArchive(spark, folder)
    archive.prefetch("invoices", "customertransactions", "customers")
    state = ArchiveState(archive)
    invoices_with_settlements = state.read("invoices").join(
        aggregate_settlements(state.read("customertransactions")), "invoiceid", "left"
    )
    payment_terms = state.read("customers").select("customerid", "paymentdays")
    invoices = join_many_to_one(
        invoices_with_settlements, payment_terms, "customerid"
    ).select(
        "invoiceid",
        "customerid",
        "paymentdays",
        F.datediff("finalizationdate", "invoicedate").alias("actual_delay"),
        (F.col("invoicedate") < date_literal(cutoff)).alias("is_earlier"),
    )
    invoices = checkpoint(invoices)
    delay_model = DelayModel.fit(
        invoices.where("is_earlier AND actual_delay IS NOT NULL")
    )
    predictions, metrics = checkpoint_and_measure(
        delay_model.predict(invoices.where(~F.col("is_earlier"))),
        scored=F.count("actual_delay"),
        model_mae=F.avg(F.abs(F.col("predicted_delay") - F.col("actual_delay"))),
        baseline_mae=F.avg(F.abs(F.col("baseline_delay") - F.col("actual_delay"))),
    )
    log.info("Mean absolute error of the payment delay in days: %s", metrics)
    metrics_df = create_literal_df(
        spark, [metrics], "scored bigint, model_mae double, baseline_mae double"
    )
    save_report(
        metrics_df,
        open_target_warehouse(spark, target).report_path("payment_delay_model"),
    )
    return predictions.select("invoiceid", "actual_delay", "predicted_delay")
