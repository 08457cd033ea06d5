import json
import math
import re
from datetime import date, datetime

import pytest

from starmart.cli.commands import REPORTS
from starmart.jobs.loads import dashboard_pages_refresh
from starmart.plain_sql import load_sql
from starmart.plans.model import SALES_FACT
from starmart.reports import dashboard, finance, operations, sales
from starmart.reports.filters import Filters
from starmart.reports.star import GoldStar, SourceStar, open_star
from starmart.reports.star.summaries import SummaryStar, rebuild_summaries
from starmart.session import map_concurrently
from starmart.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    get_final_plan,
    sort_rows,
    collect_sorted_rows,
    run_sql,
)

ALL_FILTERS = Filters(
    years=(2022, 2024),
    categories=["Corner Shop", "Cash | Carry"],
    territories=["Amber Coast", "Lake Belt", "High Moors"],
    delivery_methods=["Own Van"],
)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory, larger_archive):
    """Load a warehouse from the sample data and return its root path and the dashboard rows."""
    root = str(tmp_path_factory.mktemp("gold"))
    pages_df = dashboard_pages_refresh(
        spark, larger_archive, root, datetime(2025, 1, 1), ALL_FILTERS
    )
    return root, pages_df.collect()


@pytest.fixture(scope="module")
def stars(spark, stored, larger_archive):
    summary_star = open_star(spark, stored[0])
    source_star = open_star(spark, larger_archive)
    assert (type(summary_star), type(source_star)) == (SummaryStar, SourceStar)
    return GoldStar(Warehouse(spark, stored[0])), source_star, summary_star


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_across_gold_source_and_summaries(spark, stars, name):
    cases = [(star, filters) for filters in (Filters(), ALL_FILTERS) for star in stars]
    results = map_concurrently(
        spark, lambda case: REPORTS[name](spark, *case).collect(), cases
    )
    num_exact_cols = {"approx_active_customers": 4, "approx_invoice_quantiles": 3}.get(
        name
    )
    for gold_rows, *other_results in (results[:3], results[3:]):
        assert gold_rows
        for other_rows in other_results:
            assert_same_rows(
                [row[:num_exact_cols] for row in gold_rows],
                [row[:num_exact_cols] for row in other_rows],
            )


def test_filter_options_match_between_gold_and_source(spark, stars):
    gold_options, source_options = (
        collect_sorted_rows(dashboard.filter_options(spark, star)) for star in stars[:2]
    )
    assert gold_options == source_options


@pytest.mark.parametrize(
    "name", ["sales_kpis", "top_products", "customers_ranking", "revenue_growth"]
)
def test_filtered_reports_use_summaries_without_scanning_sales_fact(
    spark, stars, settings, name
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(REPORTS[name](spark, stars[2], ALL_FILTERS))
    assert "sales_by_" in plan
    assert not re.search("factsales|Join", plan)


def test_stale_summaries_are_ignored_after_fact_reload(spark, copy):
    rebuild_summaries(copy)
    assert type(open_star(spark, copy.root)) is SummaryStar
    copy.replace(SALES_FACT.table, copy.read(SALES_FACT.table).where("invoiceid = 2"))
    assert sales.sales_kpis(spark, copy.root).first().lines == 1


@pytest.mark.parametrize(("day", "band"), [(4, (0, 30)), (5, (31, 60))])
def test_balance_moves_to_next_aging_bucket_after_upper_bound(
    spark, sound_warehouse, day, band
):
    aging_df = finance.receivables_aging(
        spark, sound_warehouse.root, as_of=date(2024, 2, day)
    )
    assert collect_sorted_rows(
        aging_df.where("outstanding > 0"), "min_age", "max_age"
    ) == [band]


def test_all_dashboard_pages_are_refreshed_with_shared_filters(spark, stored, stars):
    datasets = {
        (page, name) for page, reports in dashboard.PAGES.items() for name in reports
    }
    assert {(row.page, row.dataset) for row in stored[1]} == datasets
    (headline,) = (
        json.loads(row.record) for row in stored[1] if row.dataset == "headline"
    )
    expected = dashboard.dashboard_home(spark, stars[1], ALL_FILTERS).first()
    assert (headline["qty"], headline["qty_text"]) == (
        expected.qty,
        f"{expected.qty:,}",
    )


@pytest.mark.parametrize(
    "name",
    [
        "revenue_by_month",
        "revenue_by_category_year",
        "revenue_by_territory",
        "category_brand_mix",
        "salesperson_performance",
        "delivery_summary",
        "outstanding_by_territory",
    ],
)
def test_row_order_matches_reference_sql(spark, stars, larger_archive, name):
    _, expected = run_sql(load_sql("starmart.reports", name), larger_archive)
    assert [tuple(row) for row in REPORTS[name](spark, stars[0]).collect()] == expected


def test_years_without_sales_return_zeros_and_empty_filters_are_ignored(spark, stars):
    no_match_filters = Filters(years=(1990, 1991))
    empty_filters = Filters(categories=[], territories=())
    assert set(sales.sales_kpis(spark, stars[0], no_match_filters).first()) == {0}
    assert set(finance.invoice_kpis(spark, stars[0], no_match_filters).first()) == {0}
    unfiltered_kpis = sales.sales_kpis(spark, stars[0]).first()
    assert sales.sales_kpis(spark, stars[0], empty_filters).first() == unfiltered_kpis


def test_filters_reject_bare_string():
    with pytest.raises(TypeError):
        Filters(categories="Corner Shop")


def test_top_products_limit_is_configurable(spark, stars):
    top_25 = sales.top_products(spark, stars[0], n=25).collect()
    assert (len(top_25), sales.top_products(spark, stars[0], n=3).collect()) == (
        25,
        top_25[:3],
    )


def test_gold_report_reads_only_fact_table_and_pushes_down_year_filter(
    spark, stars, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(
        sales.revenue_by_month(spark, stars[0], Filters(years=(2022, 2022)))
    )
    assert "Join" not in plan
    assert "GreaterThanOrEqual(datekey,20220000)" in plan
    assert "unitprice" not in plan


def test_approx_distinct_counts_are_within_five_percent(
    spark, archives, larger_archive
):
    for archive in (larger_archive, *archives):
        _, exact_rows = run_sql(
            load_sql("starmart.reports", "exact_active_customers"), archive
        )
        estimates = collect_sorted_rows(sales.approx_active_customers(spark, archive))
        for actual, expected in zip(estimates, sort_rows(exact_rows), strict=True):
            assert actual[:4] == expected[:4]
            assert actual[4:] == pytest.approx(expected[4:], rel=0.05, abs=2)


def test_approx_quantiles_are_within_one_percent_rank_error(
    spark, archives, larger_archive
):
    for archive in (larger_archive, *archives):
        amounts_by_method = dict(
            run_sql(load_sql("starmart.reports", "sorted_invoice_amounts"), archive)[1]
        )
        estimates = collect_sorted_rows(
            operations.approx_invoice_quantiles(spark, archive)
        )
        assert [row[0] for row in estimates] == sorted(amounts_by_method)
        for method, n, min_amount, *quantiles, max_amount in estimates:
            amounts = amounts_by_method[method]
            assert (n, min_amount, max_amount) == (
                len(amounts),
                amounts[0],
                amounts[-1],
            )
            for probability, estimate in zip(
                (0.25, 0.5, 0.75, 0.95), quantiles, strict=True
            ):
                min_rank = math.floor((probability - 0.01) * n)
                max_rank = math.ceil((probability + 0.01) * n + 1)
                assert (
                    amounts[max(min_rank, 1) - 1]
                    <= estimate
                    <= amounts[min(max_rank, n) - 1]
                )
