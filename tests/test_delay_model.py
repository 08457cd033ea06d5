from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import mean, median

import pytest

from starmart.jobs.receivables import payment_delay_model
from starmart.plain_sql import load_sql
from starmart.sources.json_reports import read_report
from tests.archives import generate_edge_case_tables, write_archive
from tests.support import collect_sorted_rows, run_sql

CUTOFF = date(2024, 1, 1)


def test_model_outperforms_customer_median_baseline_on_holdout(
    spark, larger_archive, warehouse
):
    _, invoices = run_sql(
        load_sql("starmart.jobs", "stg_fact_invoices"), larger_archive
    )
    _, settlements = run_sql(
        load_sql("starmart.jobs", "transaction_rollup"), larger_archive
    )
    settlement_dates = {row[0]: row[2] for row in settlements}
    training_delays, holdout = defaultdict(list), {}
    for invoice_id, invoice_date, _, _, customer_id, *_ in (
        row for row in invoices if row[1]
    ):
        delay = (
            (settlement_dates[invoice_id] - invoice_date).days
            if settlement_dates.get(invoice_id)
            else None
        )
        if invoice_date >= CUTOFF:
            holdout[invoice_id] = (customer_id, delay)
        elif delay is not None:
            training_delays[customer_id].append(delay)
    global_median = median(
        delay for delays in training_delays.values() for delay in delays
    )
    customer_medians = {
        c: median(delays) for c, delays in training_delays.items() if c is not None
    }
    baseline_mae = mean(
        abs(customer_medians.get(c, global_median) - d)
        for c, d in holdout.values()
        if d is not None
    )

    predictions = collect_sorted_rows(
        payment_delay_model(spark, larger_archive, warehouse.root)
    )
    assert [row[:2] for row in predictions] == [
        (i, holdout[i][1]) for i in sorted(holdout)
    ]
    model_mae = mean(
        abs(predicted - actual)
        for _, actual, predicted in predictions
        if actual is not None
    )
    assert model_mae < baseline_mae
    report = read_report(spark, warehouse.report_path("payment_delay_model")).first()
    assert (report.model_mae, report.baseline_mae) == pytest.approx(
        (model_mae, baseline_mae)
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path, awkward_archive):
    tables = generate_edge_case_tables(seed=1)
    dated_invoices = [row for row in tables["invoices"] if row["invoicedate"]]
    holdout_ids = {
        row["invoiceid"] for row in dated_invoices if row["invoicedate"] >= CUTOFF
    }
    for transaction in tables["customertransactions"]:
        if transaction["invoiceid"] in holdout_ids:
            transaction["finalizationdate"] = CUTOFF + timedelta(days=999)
    original_predictions, altered_predictions = (
        collect_sorted_rows(
            payment_delay_model(spark, archive), "invoiceid", "predicted_delay"
        )
        for archive in (awkward_archive, write_archive(tmp_path, **tables))
    )
    assert original_predictions == altered_predictions
    assert {
        invoice_id
        for invoice_id, predicted in original_predictions
        if predicted is not None
    } == holdout_ids


def test_predicts_zero_without_training_data(spark, tmp_path):
    invoice = {
        "invoiceid": 1,
        "invoicedate": CUTOFF,
        "arrived_at": datetime(2024, 1, 1),
    }
    predictions_df = payment_delay_model(
        spark, write_archive(tmp_path, invoices=[invoice])
    )
    assert collect_sorted_rows(predictions_df) == [(1, None, 0)]
