import random
from datetime import date

import numpy as np
import pytest

from starmart.operators import summaries
from tests.support import assert_same_rows, collect_sorted_rows


def test_five_number_summary_matches_numpy_interpolation(frame):
    rng = random.Random(4)
    groups = {
        size: [rng.randrange(-5, 30) for _ in range(size)] for size in (1, 2, 7, 500)
    }
    pairs = [(group, value) for group, values in groups.items() for value in values]
    df = frame("g int, v int", (1, None), *pairs)
    expected = [
        (size, size, min(values), *np.quantile(values, [0.25, 0.5, 0.75]), max(values))
        for size, values in groups.items()
    ]
    assert_same_rows(summaries.five_number_summary(df, ["g"], "v").collect(), expected)


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([-3, -3, 0, 6, None], [(1, -3, 0, 2), (2, 0, 3, 1), (3, 3, 6, 1)]),
        ([0, 9], [(1, 0, 3, 1), (2, 3, 6, 0), (3, 6, 9, 1)]),
        ([4, 4], [(1, 4, 4, 2)]),
        ([None], []),
    ],
)
def test_histogram_assigns_boundary_values_to_upper_bin(frame, values, bins):
    assert (
        collect_sorted_rows(summaries.histogram(frame("v int", *zip(values)), "v", 3))
        == bins
    )


def test_pareto_cumulative_percentage_exceeds_100_with_negative_values(frame):
    df = frame("name string, v int", ("d", None), ("c", -20), ("b", 60), ("a", 60))
    assert collect_sorted_rows(
        summaries.pareto_analysis(df, "v", ["name"]), "position", "name", "cum_pct"
    ) == [
        (1, "a", 60),
        (2, "b", 120),
        (3, "c", 100),
        (4, "d", None),
    ]


def test_rollup_distinguishes_null_group_keys_from_totals(frame):
    df = frame("a string, b string, v int", (None, None, 1), ("x", "y", 2))
    assert collect_sorted_rows(summaries.rollup_hierarchy(df, ["a", "b"], "v")) == [
        ("a", None, None, 1),
        ("a", "x", None, 2),
        ("b", None, None, 1),
        ("b", "x", "y", 2),
        ("total", None, None, 3),
    ]


def test_forecast_extrapolates_linear_trend(frame):
    monthly_rows = [(None, date(2023, month, 1), 10 * month) for month in (10, 11, 12)]
    monthly_df = frame("s string, p date, v int", *monthly_rows)
    forecast_df = summaries.seasonal_forecast(monthly_df, "s", "p", "v", 2)
    expected = [
        (None, date(2024, 1, 1), 10.0, 130.0),
        (None, date(2024, 2, 1), 10.0, 140.0),
    ]
    assert_same_rows(forecast_df.collect(), expected)


def test_forecast_from_single_month_is_flat(frame):
    single_month_df = frame("s string, p date, v int", ("a", date(2023, 5, 1), 7))
    forecast_df = summaries.seasonal_forecast(single_month_df, "s", "p", "v", 12)
    assert collect_sorted_rows(forecast_df, "slope", "forecast") == [(0, 7)] * 12
