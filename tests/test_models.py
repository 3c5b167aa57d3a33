"""Validate models against brute-force solutions, ground truth or held-out dates."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.domain import MEASURES
from seriesflow.jobs.backtests import backtest_inflation, backtest_recessions
from seriesflow.models import forecast, regimes, robust_line, shocks, trend
from seriesflow.operators.indicators import build_wide_table
from seriesflow.plans.context import create_empty_store, read_facts, load_indicator_view
from seriesflow.schemas import FACTS, INDICATOR_VIEW
from tests.builders import decimal, month, monthly, collect_sorted


def make_cross_section_view(frames, points):
    """Build a single-date indicator view with one entity per (rate, inflation, unemployment) point."""
    rows = [
        (i, month(0), *[decimal(round(value, 2)) for value in point], 0)
        for i, point in enumerate(points)
    ]
    return frames.of(INDICATOR_VIEW, rows)


def make_store(facts):
    store = create_empty_store(facts.sparkSession)
    store.facts.replace(facts.to(FACTS))
    return store


def dense_trend(values: np.ndarray) -> np.ndarray:
    second_differences = np.diff(np.eye(len(values)), 2, axis=0)
    penalty = trend.MONTHLY_SMOOTHING * second_differences.T @ second_differences
    return np.linalg.solve(np.eye(len(values)) + penalty, values)


def test_trend_matches_dense_solver_across_series_lengths(frames):
    rng = np.random.default_rng(1)
    series = [
        rng.integers(0, 900, length) / 10 for length in (1, 2, 3, 4, 5, 900, 1, 77)
    ]
    rows = [
        row
        for i, values in enumerate(series)
        for row in monthly("UNRATE", [None, *values], i, 1950)
    ]
    actual = collect_sorted(
        trend.unemployment_trend(frames.facts(rows[::-1])),
        "entity_id",
        "obs_date",
        "trend",
    )
    assert [row[2] for row in actual] == pytest.approx(
        np.concatenate(list(map(dense_trend, series))), abs=1e-6
    )


def mean_huber_loss(residuals: np.ndarray) -> float:
    return np.where(abs(residuals) <= 1, residuals**2 / 2, abs(residuals) - 0.5).mean()


def compute_min_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum mean Huber loss by nested bisection on slope and intercept. The loss is convex in both."""

    def find_root(decreasing_fn, low, high):
        for _ in range(90):
            mid = (low + high) / 2
            low, high = (mid, high) if decreasing_fn(mid) > 0 else (low, mid)
        return low

    def compute_residuals(slope):
        detrended = y - slope * (x - np.median(x))
        return detrended - find_root(
            lambda intercept: np.clip(detrended - intercept, -1, 1).sum(),
            detrended.min(),
            detrended.max(),
        )

    max_slope = np.ptp(y) / np.diff(np.unique(x)).min() + 1
    best_slope = find_root(
        lambda slope: np.clip(compute_residuals(slope), -1, 1) @ (x - np.median(x)),
        -max_slope,
        max_slope,
    )
    return mean_huber_loss(compute_residuals(best_slope))


def assert_fits_minimize_huber_loss(view) -> None:
    points = view.dropna(subset=["cpi_yoy", "unemployment"]).toPandas()
    by_decade = points.groupby(
        [obs_date.year // 10 * 10 for obs_date in points.obs_date]
    )
    expected = {
        decade: rows for decade, rows in by_decade if rows.unemployment.nunique() > 1
    }
    fits = robust_line.robust_tradeoff_lines(view).collect()
    assert sorted(fit.decade for fit in fits) == sorted(expected)
    for fit in fits:
        x, y = (
            expected[fit.decade][column].to_numpy(float)
            for column in ("unemployment", "cpi_yoy")
        )
        assert fit.points == len(x)
        assert fit.mean_loss == pytest.approx(
            mean_huber_loss(y - fit.intercept - fit.slope * x), abs=1e-9
        )
        assert fit.mean_loss <= compute_min_huber_loss(x, y) * (1 + 1e-6) + 1e-10


def test_robust_regression_minimizes_huber_loss_on_sample_data(spark, sample_dir):
    assert_fits_minimize_huber_loss(load_indicator_view(spark, sample_dir))


def test_robust_regression_minimizes_huber_loss_on_edge_cases(frames):
    rng = np.random.default_rng(2)
    points_by_decade = [
        [(4, 1), (4, 9)],
        [(4, 1), (4.01, 900)],
        [(3, 7), (4, 7), (5, 7)],
    ]
    for count in (3, 4, 5, 8, 13, 40, 200):
        for scale in (1, 100, 10_000):
            x = rng.choice([5, 5, 5, 5, 5, 5, 5, 700], count) + rng.normal(size=count)
            points_by_decade.append(zip(x, scale * rng.standard_cauchy(count)))
    rows = [
        (
            i,
            date(1800 + 10 * decade, 1, 1),
            None,
            decimal(round(y, 2)),
            decimal(round(x, 2)),
            0,
        )
        for decade, points in enumerate(points_by_decade)
        for i, (x, y) in enumerate(points)
    ]
    assert_fits_minimize_huber_loss(frames.of(INDICATOR_VIEW, rows))


def assert_valid_regime_clusters(view) -> None:
    assignments = regimes.assign_regimes(view).toPandas()
    features = assignments[MEASURES].to_numpy(float)
    labels = assignments.regime.to_numpy()
    nonconstant_features = features[:, np.ptp(features, axis=0) > 0]
    scaled_features = nonconstant_features / nonconstant_features.std(axis=0)

    def squared_distances(clusters):
        centroids = [
            scaled_features[clusters == cluster].mean(axis=0)
            for cluster in np.unique(clusters)
        ]
        return np.column_stack(
            [((scaled_features - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    def within_cluster_distances(clusters):
        return squared_distances(clusters)[
            np.arange(len(clusters)), np.unique(clusters, return_inverse=True)[1]
        ]

    assert len(assignments) == view.dropna(subset=MEASURES).count()
    assert set(labels) == set(range(min(4, len(np.unique(features, axis=0)))))
    assert np.all(
        np.diff([features[labels == regime, 1].mean() for regime in np.unique(labels)])
        >= -1e-12
    )
    assert (
        np.mean(
            within_cluster_distances(labels)
            <= squared_distances(labels).min(axis=1) + 1e-12
        )
        >= 0.95
    )
    assert (
        within_cluster_distances(labels).sum()
        <= within_cluster_distances(
            2 * (features[:, 1] > 2) + (features[:, 2] > 4)
        ).sum()
        + 1e-9
    )


def test_regime_clustering_on_sample_data(spark, sample_dir):
    assert_valid_regime_clusters(load_indicator_view(spark, sample_dir))


@pytest.mark.parametrize(
    "points",
    [
        [(1, 5, 5)],
        [(0.1, 5, 5)] * 3 + [(0.7, 5, 5)] * 3,
        [(1, 5, 5), (1, 6, 5), (1, 7, 5), (1, 8, 5), (1, 8, 5)],
        [
            (1, 1, 1),
            (9, 2, 4),
            (1, 2.01, 4.01),
            (9, 3, 9),
            (5, 1e6, 5),
            (5, 1, 5),
            (5, 3, 3),
        ],
        np.random.default_rng(3).normal(20, 3, (300, 3)).tolist(),
    ],
    ids=["one", "two distinct", "constant measures", "outlier", "one target group"],
)
def test_regime_clustering_on_edge_cases(frames, points):
    assert_valid_regime_clusters(make_cross_section_view(frames, points))


def simulate_economy(num_months: int) -> np.ndarray:
    """Simulate an economy where a unit rate shock adds 0.5 to next month's unemployment and effects decay by a factor of 0.8."""
    rng = np.random.default_rng(4)
    series = np.zeros((num_months, 3))
    for t in range(1, num_months):
        rate, inflation, unemployment = series[t - 1]
        shock = rate - inflation
        inflation = 0.8 * inflation - 0.2 * shock + rng.normal(0, 0.1)
        unemployment = 0.8 * unemployment + 0.5 * shock + rng.normal(0, 0.1)
        series[t] = inflation + rng.normal(0, 0.3), inflation, unemployment
    return series + 4


def test_local_projections_match_per_horizon_ols():
    series = simulate_economy(80)
    series[[7, 30], [0, 2]] = np.nan
    months_used, estimates = shocks.fit_local_projections(series, 45, min_months=36)
    horizons = np.flatnonzero(months_used >= 36)
    assert 0 < len(horizons) < 46 and np.isnan(estimates[months_used < 36]).all()
    for horizon, count, estimate in zip(
        horizons, months_used[horizons], estimates[horizons]
    ):
        months = range(shocks.LAGS, len(series) - horizon)
        regressors = [
            [*series[t], 1, *series[t - shocks.LAGS : t].flat] for t in months
        ]
        samples = np.hstack([regressors, series[shocks.LAGS + horizon :, 1:]])
        design_matrix, targets = np.hsplit(
            samples[~np.isnan(samples).any(axis=1)], [-2]
        )
        pseudoinverse = np.linalg.pinv(design_matrix)
        residuals = targets - design_matrix @ pseudoinverse @ targets
        std_errors = np.sqrt(pseudoinverse[0] ** 2 @ residuals**2)
        assert count == len(design_matrix)
        assert estimate == pytest.approx(
            [*pseudoinverse[0] @ targets, *std_errors], abs=1e-7
        )


def test_shock_responses_recover_simulated_effects_despite_outlier(frames):
    rate, inflation, unemployment = simulate_economy(900).T
    cpi = [100.0] * 12
    for yoy_percent in inflation[12:]:
        cpi.append(cpi[-12] * (1 + yoy_percent / 100))
    unemployment[400] *= 10
    series = {"FEDFUNDS": rate, "CPIAUCSL": cpi, "UNRATE": unemployment}
    fixed_rate_series = {**series, "FEDFUNDS": np.full(900, 3.3)}
    rows = [
        row
        for entity_id, entity_series in enumerate([series, fixed_rate_series])
        for series_id, values in entity_series.items()
        for row in monthly(series_id, np.round(values, 4), entity_id, 1950)
    ]
    facts = frames.facts(rows + monthly("UNRATE", [1], entity_id=2))
    responses = (
        shocks.estimate_rate_shock_responses(facts, max_spike=3)
        .orderBy("entity_id", "horizon_months")
        .toPandas()
    )
    assert (
        responses.reason.tolist()
        == [None] * 37 + ["no_surprise"] * 37 + ["too_few_months"] * 37
    )
    assert responses[37:][shocks.ESTIMATE_COLUMNS].isna().all(axis=None)

    estimates = responses[:37]
    decay = np.array([0, *0.8 ** np.arange(36)])
    assert np.all(
        abs(estimates.unemployment_response - 0.5 * decay)
        <= 4 * estimates.unemployment_std_error + 1e-6
    )
    assert np.all(
        abs(estimates.inflation_response + 0.2 * decay)
        <= 4 * estimates.inflation_std_error + 1e-6
    )
    assert estimates.unemployment_std_error.max() < 0.05


def test_shock_responses_retain_trailing_spike_and_entities_with_short_history(frames):
    def make_entity_rows(entity_id: int, rates: list[float]) -> list[tuple]:
        cpi_rows = monthly("CPIAUCSL", [100] * (12 + len(rates)), entity_id, start=2019)
        return (
            cpi_rows
            + monthly("FEDFUNDS", rates, entity_id)
            + monthly("UNRATE", [4] * len(rates), entity_id)
        )

    facts = frames.facts(
        make_entity_rows(1, [5.5] * 30 + [20] + [5.5] * 28 + [10])
        + make_entity_rows(2, [5.5] * 20)
    )
    for max_spike, months_used in [(None, 58), (3, 55)]:
        responses = shocks.estimate_rate_shock_responses(facts, max_spike=max_spike)
        assert responses.count() == 2 * 37
        horizon_zero_rows = collect_sorted(
            responses.where("horizon_months = 0"), "entity_id", "months_used", "reason"
        )
        assert horizon_zero_rows == [(1, months_used, None), (2, 18, "too_few_months")]


def test_fits_raise_on_non_convergence(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(regimes, "MAX_STEPS", 1)
    monkeypatch.setattr(robust_line, "MAX_PASSES", 1)
    for fit in (regimes.assign_regimes, robust_line.robust_tradeoff_lines):
        with pytest.raises(RuntimeError, match="did not settle"):
            fit(load_indicator_view(spark, sample_dir))


def test_classifier_detects_held_out_recessions_without_label_leakage(
    spark, sample_dir
):
    facts = read_facts(spark, sample_dir)
    result = backtest_recessions(make_store(facts))
    scored = result.predictions.toPandas()
    assert (
        len(scored)
        == facts.where(
            "series_id = 'UNRATE' AND value IS NOT NULL AND year(obs_date) >= 2020"
        ).count()
    )
    assert scored.probability.between(0, 1).all()

    margins = np.subtract.outer(
        *[scored.probability[scored.label == label].to_numpy() for label in (1, 0)]
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.85
    assert result.quality.first().area_under_roc == pytest.approx(auc, abs=0.005)

    unlabeled_result = backtest_recessions(
        make_store(facts.where("series_id != 'USREC' OR year(obs_date) < 2020"))
    )
    assert collect_sorted(unlabeled_result.predictions.drop("label")) == collect_sorted(
        result.predictions.drop("label")
    )


@pytest.mark.parametrize(
    "flags", [[], [0] * 12, [0] + [1] * 11], ids=["no flags", "one label", "separable"]
)
def test_classifier_returns_probabilities_for_degenerate_training_data(frames, flags):
    facts = frames.facts(
        monthly("UNRATE", range(14), start=2019) + monthly("USREC", flags, start=2019)
    )
    result = backtest_recessions(make_store(facts))
    assert [0 <= row.probability <= 1 for row in result.predictions.collect()] == [
        True,
        True,
    ]
    assert collect_sorted(result.quality) == [(0, 0, None)]


def test_forecasts_beat_naive_baseline_without_lookahead(spark, sample_dir):
    facts = read_facts(spark, sample_dir)
    result = backtest_inflation(make_store(facts))
    scored = result.predictions.dropna().toPandas()
    actual = scored.actual.astype(float)
    naive_forecast = scored.cpi_yoy.astype(float)
    metrics = (
        len(scored),
        abs(actual - scored.forecast).mean(),
        abs(actual - naive_forecast).mean(),
    )
    assert metrics[1] < metrics[2]
    assert tuple(result.quality.first()) == pytest.approx(metrics)

    before_cutoff = F.col("obs_date") < date(2022, 6, 10)
    truncated_result = backtest_inflation(make_store(facts.where(before_cutoff)))
    assert collect_sorted(
        truncated_result.predictions.drop("actual")
    ) == collect_sorted(result.predictions.where(before_cutoff).drop("actual"))


def test_forecast_horizon_is_clamped_to_month_end(frames):
    cpi_by_date = {
        date(2021, 11, 30): 110,
        date(2022, 2, 27): 120,
        date(2022, 2, 28): 130,
    }
    facts = frames.facts(
        monthly("CPIAUCSL", [100] * 12)
        + [(1, "CPIAUCSL", *row) for row in cpi_by_date.items()]
    )
    assert collect_sorted(
        forecast.build_forecast_features(build_wide_table(facts)), "cpi_yoy", "actual"
    ) == [(10, 30), (20, None), (30, None)]
