"""Tests for distribution profiling against NumPy and hand-computed results."""

import math
import random

import numpy as np
import pytest

from creditmart.operators import drift, portfolio, profiling
from creditmart.operators.joins import WEIGHT
from creditmart.plans import portfolio as portfolio_plans
from creditmart.plans import profiling as profiling_plans
from creditmart.plans.portfolio_sql import EXACT_DISTINCT_BORROWERS
from creditmart.plans.standard import MONTHS
from creditmart.schemas import CLICKSTREAM_FEATURES
from creditmart.session import create_small_df
from tests.odd_rows import JULY, NAN
from tests.support import connect_duckdb

COLUMNS = ["x", "constant", "empty"]


@pytest.fixture(scope="module")
def tiny(spark):
    rows = [(x, 7.0, None) for x in (1.0, 2.0, 3.0, 100.0, NAN, None)]
    return create_small_df(spark, rows, "x double, constant double, empty double")


@pytest.fixture(scope="module")
def tiny_counts(tiny):
    return profiling.frequencies(tiny, COLUMNS)


def test_histogram_includes_max_in_last_bin_and_widens_constant_range(tiny):
    bins = sorted(
        profiling.histogram(
            profiling.weighted_observations(tiny, COLUMNS), bins=2
        ).collect()
    )
    assert list(map(tuple, bins)) == [
        ("constant", 0, 6.5, 7.0, 0),
        ("constant", 1, 7.0, 7.5, 6),
        ("x", 0, 1.0, 50.5, 3),
        ("x", 1, 50.5, 100.0, 1),
    ]


def test_quantiles_interpolate_and_include_all_null_features(tiny_counts):
    actual = profiling.quantiles(tiny_counts, COLUMNS, [99]).collect()
    assert {row.feature: (row.n, row.quantile) for row in actual} == {
        "x": (4, pytest.approx(97.09)),
        "constant": (6, 7.0),
        "empty": (0, None),
    }


def test_trimming_drops_rows_rather_than_clipping_them(tiny):
    assert sorted(
        row.x for row in profiling.trim_above_quantile(tiny, "x").collect()
    ) == [1, 2, 3]
    assert profiling.trim_above_quantile(tiny, "empty").count() == 0


def test_density_curve_skips_constant_and_all_null_features(tiny_counts):
    assert {row.feature for row in profiling.density_curve(tiny_counts).collect()} == {
        "x"
    }


def test_correlation_is_null_for_constant_or_all_null_column(tiny):
    matrix = profiling.correlation_matrix(tiny, ["x", "constant"]).collect()
    assert [(row.n, row.correlation) for row in matrix] == [(4, 1.0), *[(4, None)] * 3]
    null_matrix = profiling.correlation_matrix(tiny, ["x", "empty"]).collect()
    assert [(row.n, row.correlation) for row in null_matrix] == [(0, None)] * 4


def test_weighted_quantiles_and_densities_match_numpy(spark, many_partitions):
    rng = random.Random(11)
    rows = [
        (round(rng.lognormvariate(0, 1), 2), rng.randint(1, 4)) for _ in range(2000)
    ]
    rows += [(0.5, 2500), (900.0, 1)]
    values = np.repeat(*zip(*rows))
    counts = profiling.frequencies(
        create_small_df(spark, rows, f"x double, {WEIGHT} bigint"), ["x"]
    )

    percentiles = [0, 1, 33, 50, 75, 99, 100]
    actual = profiling.quantiles(counts, ["x"], percentiles).orderBy("pct").collect()
    assert [row.quantile for row in actual] == pytest.approx(
        np.percentile(values, percentiles)
    )

    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    z = (np.linspace(values.min(), values.max(), 200)[:, None] - values) / bandwidth
    density = np.exp(-z * z / 2).mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    curve = profiling.density_curve(counts).orderBy("point_no").collect()
    expected = np.where(density < profiling.DENSITY_FLOOR, 0, density)
    assert [row.density for row in curve] == pytest.approx(expected, rel=1e-9, abs=0)


def assert_within_rank_error(estimate: float, sorted_values: list, pct: int):
    n = len(sorted_values)
    low = math.floor((pct / 100 - 0.001) * n)
    high = math.ceil((pct / 100 + 0.001) * n) + 1
    assert sorted_values[max(low, 1) - 1] <= estimate <= sorted_values[min(high, n) - 1]


def test_monthly_approx_quantiles_cover_every_feature(spark, messy, messy_dir):
    values_by_month_feature = {}
    for row in messy.clickstream().collect():
        for name in CLICKSTREAM_FEATURES:
            if row.snapshot_date in MONTHS and row[name] is not None:
                values_by_month_feature.setdefault(
                    (row.snapshot_date, name), []
                ).append(row[name])
    actual = profiling_plans.approx_feature_quantiles(spark, messy_dir).collect()
    assert len(actual) == len(values_by_month_feature) * len(profiling.PERCENTILES)
    for row in actual:
        values = sorted(values_by_month_feature[row.snapshot_date, row.feature])
        assert row.n == len(values)
        assert_within_rank_error(row.estimate, values, row.pct)


def test_approx_quantiles_stay_within_rank_error_across_partitions(spark):
    df = spark.range(300_000, numPartitions=40).selectExpr("double(hash(id)) AS x")
    values = sorted(df.toArrow()["x"].to_pylist())
    for row in profiling.approx_quantiles(df, ["x"]).collect():
        assert_within_rank_error(row.estimate, values, row.pct)


def test_approx_distinct_borrowers_is_within_tolerance(spark, messy_dir):
    with connect_duckdb(messy_dir) as connection:
        exact = sorted(connection.execute(EXACT_DISTINCT_BORROWERS).fetchall())
    actual = sorted(
        portfolio_plans.approx_distinct_borrowers(spark, messy_dir).collect()
    )
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for actual_row, exact_row in zip(actual, exact):
        assert actual_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_distinct_borrowers_ignores_duplicates_in_large_portfolio(spark):
    loans = spark.range(200_000, numPartitions=5).selectExpr(
        "string(id) AS customer_id",
        "add_months('2024-01-01', id % 2) AS snapshot_date",
        "0 AS dpd",
    )
    estimates, estimates_with_duplicates = (
        sorted(portfolio.approx_distinct_borrowers(df).drop("n_rows").collect())
        for df in (loans, loans.union(loans).repartition(3))
    )
    assert estimates == estimates_with_duplicates
    assert estimates[1][1:] == pytest.approx((100_000, 0, 200_000), rel=0.05)


def test_psi_is_null_without_baseline_and_large_for_full_distribution_shift(spark):
    schema = "snapshot_date date, x int, model_predictions double"
    df = create_small_df(spark, [(MONTHS[0], None, 0.1), (JULY, 4, 1.0)], schema)
    full_shift_psi = 2 * (1 - 0.0001) * math.log(1 / 0.0001)
    (shifted,) = drift.feature_drift(df, ["x"], "2023-01-01", "2023-06-30").collect()
    assert shifted.psi == pytest.approx(full_shift_psi)
    (no_baseline,) = drift.feature_drift(
        df, ["x"], "2023-02-01", "2023-06-30"
    ).collect()
    assert no_baseline.psi is None
    drift_rows = sorted(drift.score_drift(df, "2023-01-01", "2023-06-30").collect())
    assert [row.psi for row in drift_rows] == pytest.approx([0, full_shift_psi])
    assert {
        row.psi for row in drift.score_drift(df, "2020-01-01", "2020-06-30").collect()
    } == {None}
