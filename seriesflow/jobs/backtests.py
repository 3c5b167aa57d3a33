"""Model backtests using a time-based train/test split."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.models import forecast, recession
from seriesflow.operators.indicators import build_wide_table
from seriesflow.runtime import cached
from seriesflow.sources.store import Store

# Models are trained on dates before the cutoff and tested on dates on or after it.
DEFAULT_CUTOFF = date(2020, 1, 1)


@dataclass(frozen=True)
class BacktestResult:
    """Saved predictions for the test period and a single row of evaluation metrics."""

    predictions: DataFrame
    quality: DataFrame


def backtest_recessions(store: Store, cutoff: date = DEFAULT_CUTOFF) -> BacktestResult:
    """Backtest the recession classifier.

    Writes the ``recession_probabilities`` and ``recession_classifier_quality`` reports.
    """
    is_train = F.col("obs_date") < cutoff
    with cached(recession.build_recession_features(store.facts.read())) as features:
        model = recession.train_classifier(features.filter(is_train))
        scored = store.report("recession_probabilities").replace(
            model.score(features.filter(~is_train))
        )
    metrics = store.report("recession_classifier_quality").replace(
        recession.evaluate_classifier(scored.rows)
    )
    return BacktestResult(scored.rows, metrics.rows)


def backtest_inflation(store: Store, cutoff: date = DEFAULT_CUTOFF) -> BacktestResult:
    """Backtest the inflation forecast model.

    Writes the ``inflation_forecasts`` and ``inflation_forecast_errors`` reports.
    """
    with cached(
        forecast.build_forecast_features(build_wide_table(store.facts.read()))
    ) as features:
        weights = forecast.fit_weights(features, before=cutoff)
        predictions = forecast.forecast_inflation(
            features.filter(F.col("obs_date") >= cutoff), weights
        )
        forecasts = store.report("inflation_forecasts").replace(predictions)
    errors = store.report("inflation_forecast_errors").replace(
        forecast.compute_forecast_errors(forecasts.rows)
    )
    return BacktestResult(forecasts.rows, errors.rows)
