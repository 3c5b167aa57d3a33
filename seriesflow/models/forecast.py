"""Forecast year-over-year inflation three months ahead.

Over the horizon, one quarter of price growth drops out of the 12-month window and a new quarter enters it.
The outgoing quarter is already known. The model is pooled across all entities and predicts the incoming
quarter from recent price growth rates.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.functions.dates import month_number
from seriesflow.operators.indicators import lag_twelve_rows
from seriesflow.schemas import WIDE_KEY

HORIZON_MONTHS = 3

# Lookback windows for the price growth features, in months.
GROWTH_WINDOWS = (3, 6, 12)
FEATURES = [f"pace_{window_months}" for window_months in GROWTH_WINDOWS]

# Changes over the horizon beyond this many percentage points are treated as CPI data entry errors and ignored.
FEATURE_CLIP_LIMIT = 10.0


def build_forecast_features(wide_df: DataFrame) -> DataFrame:
    """Return the features and ``actual`` inflation at the horizon for each row with non-null inflation.

    Each feature is the incoming growth extrapolated from a lookback window, minus the outgoing growth. It is zero
    if inputs are missing or the 12-row lag is not one year back, so the forecast falls back to the last value.
    """
    month_window = Window.partitionBy("entity_id").orderBy("month")

    def lag_log_index(months_ago: int) -> Column:
        return F.max("log_index").over(
            month_window.rangeBetween(-months_ago, -months_ago)
        )

    def build_feature(window_months: int) -> Column:
        incoming_growth = (F.col("log_index") - lag_log_index(window_months)) * (
            HORIZON_MONTHS / window_months
        )
        change = incoming_growth - (
            lag_log_index(12 - HORIZON_MONTHS) - lag_log_index(12)
        )
        return F.when(
            F.col("spans_a_year") & (F.abs(change) <= FEATURE_CLIP_LIMIT), change
        ).otherwise(0.0)

    horizon_window = month_window.rangeBetween(HORIZON_MONTHS, HORIZON_MONTHS)
    horizon_rows_sql = (
        f"filter(later, row -> row.obs_date = add_months(obs_date, {HORIZON_MONTHS}))"
    )
    return (
        wide_df.withColumns(
            {"month": month_number("obs_date"), "log_index": F.log("cpi_index") * 100}
        )
        .withColumn("spans_a_year", F.col("month") - lag_twelve_rows("month") == 12)
        .filter("cpi_index IS NOT NULL")
        .withColumns(
            {
                "later": F.collect_list(F.struct("obs_date", "cpi_yoy")).over(
                    horizon_window
                ),
                **dict(zip(FEATURES, map(build_feature, GROWTH_WINDOWS))),
            }
        )
        .filter("cpi_yoy IS NOT NULL")
        .selectExpr(
            *WIDE_KEY,
            "cpi_yoy",
            f"get({horizon_rows_sql}, 0).cpi_yoy AS actual",
            *FEATURES,
        )
    )


def fit_weights(features_df: DataFrame, before: date) -> list[float]:
    """Fit least-squares feature weights on rows whose target date is earlier than ``before``."""
    history_df = features_df.filter(F.add_months("obs_date", HORIZON_MONTHS) < before)
    train_df = history_df.withColumn(
        "swing", F.expr("double(actual - cpi_yoy)")
    ).filter(F.abs("swing") <= FEATURE_CLIP_LIMIT)
    cross_products = [
        f"coalesce(sum({left} * {right}), 0)"
        for left in FEATURES
        for right in [*FEATURES, "swing"]
    ]
    normal_equations = np.reshape(
        train_df.selectExpr(*cross_products).first(), (len(FEATURES), -1)
    )
    weights = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-9
    )[0]
    # Spark's floating-point summation order is nondeterministic; round to keep forecasts reproducible.
    return np.round(weights, 6).tolist()


def forecast_inflation(features_df: DataFrame, weights: list[float]) -> DataFrame:
    """Apply the fitted weights to compute a ``forecast`` for each row."""
    predicted_change = sum(
        F.col(name) * weight for name, weight in zip(FEATURES, weights)
    )
    return features_df.select(
        *WIDE_KEY,
        "cpi_yoy",
        "actual",
        (F.col("cpi_yoy") + predicted_change).alias("forecast"),
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of the naive last-value baseline."""
    return forecasts.selectExpr(
        "count(actual) AS tested_forecasts",
        "avg(abs(actual - forecast)) AS model_error",
        "avg(abs(double(actual - cpi_yoy))) AS repeat_error",
    )
