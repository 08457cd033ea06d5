"""Compare each job and report that has reference SQL against it on sample, edge-case and empty data."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from starmart.plain_sql import load_sql
from tests.support import assert_matches_sql

# Exact queries used as baselines when testing the approximate reports.
BASELINE_QUERIES = {"exact_active_customers", "sorted_invoice_amounts"}


def get_queries_with_sql(package):
    functions = {}
    for module_info in pkgutil.iter_modules(
        importlib.import_module(package).__path__, f"{package}."
    ):
        members = vars(importlib.import_module(module_info.name)).items()
        functions |= {
            n: f
            for n, f in members
            if getattr(f, "__module__", None) == module_info.name
        }
    names = {
        path.name.removesuffix(".sql")
        for path in files(package).joinpath("sql").iterdir()
    }
    return {
        name: (functions[name], load_sql(package, name))
        for name in names - BASELINE_QUERIES
    }


QUERIES_WITH_SQL = get_queries_with_sql("starmart.reports") | get_queries_with_sql(
    "starmart.jobs"
)


@pytest.fixture(scope="module")
def comparisons(request, spark, archives):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(3)
    yield {
        name: pool.submit(assert_matches_sql, spark, *QUERIES_WITH_SQL[name], archives)
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES_WITH_SQL))
def test_result_matches_reference_sql(comparisons, name):
    comparisons[name].result()
