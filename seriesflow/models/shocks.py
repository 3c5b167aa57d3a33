"""Estimate the impulse responses of inflation and unemployment to a policy rate shock.

Uses local projections (Jordà, 2005). For each horizon, a measure's future value is regressed on the current rate,
controlling for current inflation and unemployment and for lags of all three. The shock is the part of the rate
that the controls do not explain. Because the controls include lags, White standard errors are sufficient (Montiel
Olea and Plagborg-Møller, 2021). Each entity is fitted separately, on a small dataset bounded by its date range.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.domain import MEASURES
from seriesflow.functions.dates import month_number
from seriesflow.functions.numbers import float_percent_change
from seriesflow.operators.indicators import pivot_series
from seriesflow.operators.timeseries import value_at_year_offset
from seriesflow.runtime import register_module_by_value

register_module_by_value(__name__)

# Number of monthly lags included in the controls.
LAGS = 2

ESTIMATE_COLUMNS = [
    "inflation_response",
    "unemployment_response",
    "inflation_std_error",
    "unemployment_std_error",
]
IMPULSE_RESPONSE_SCHEMA = f"entity_id long, horizon_months int, months_used long, {' double, '.join(ESTIMATE_COLUMNS)} double, reason string"


def estimate_rate_shock_responses(
    facts: DataFrame,
    max_horizon: int = 36,
    min_months: int = 36,
    max_spike: float | None = None,
) -> DataFrame:
    """Estimate responses to a one-point rate shock per entity and horizon, in percentage points, with standard errors.

    If estimation is not possible, the estimates are null and ``reason`` is ``too_few_months`` (fewer than
    ``min_months`` complete observations) or ``no_surprise`` (the controls fully explain the rate).
    Outliers are kept by default. If ``max_spike`` is set, values more than that many points above both
    neighbours, or below both, are excluded.
    """
    inflation = float_percent_change(
        F.col("cpi_index"), value_at_year_offset("cpi_index", ["entity_id"], -1)
    )

    def estimate_entity_responses(table: pa.Table) -> pa.Table:
        monthly_matrix = _build_monthly_matrix(table.filter(table["month"].is_valid()))
        if max_spike is not None:
            monthly_matrix = _remove_spikes(monthly_matrix, max_spike)
        months_used, estimates = fit_local_projections(
            monthly_matrix, max_horizon, min_months
        )
        reasons = np.where(months_used < min_months, "too_few_months", "no_surprise")
        return pa.table(
            {
                "entity_id": pa.repeat(table["entity_id"][0], max_horizon + 1),
                "horizon_months": np.arange(max_horizon + 1, dtype="int32"),
                "months_used": months_used,
                **{
                    name: pa.array(values, from_pandas=True)
                    for name, values in zip(ESTIMATE_COLUMNS, estimates.T)
                },
                "reason": pa.array(reasons, mask=~np.isnan(estimates[:, 0])),
            }
        )

    return (
        pivot_series(facts)
        .withColumn("cpi_yoy", inflation)
        .withColumn("month", F.when(F.day("obs_date") == 1, month_number("obs_date")))
        .select(
            "entity_id", "month", *[F.col(name).cast("double") for name in MEASURES]
        )
        .groupBy("entity_id")
        .applyInArrow(estimate_entity_responses, IMPULSE_RESPONSE_SCHEMA)
    )


def _build_monthly_matrix(table: pa.Table) -> np.ndarray:
    """Build a dense month-by-measure matrix from the first month to the last, with NaN for missing values."""
    months = table["month"].to_numpy()
    row_indices = months - min(months, default=0)
    monthly_matrix = np.full((row_indices.max(initial=0) + 1, len(MEASURES)), np.nan)
    monthly_matrix[row_indices] = np.column_stack(
        [table[name].to_numpy() for name in MEASURES]
    )
    return monthly_matrix


def _build_lags_and_leads(
    monthly_matrix: np.ndarray, max_lag: int, max_lead: int
) -> np.ndarray:
    """Return shifted views of a month-by-measure matrix, from ``max_lag`` months back to ``max_lead`` months ahead."""
    padded = np.pad(
        monthly_matrix, ((max_lag, max_lead), (0, 0)), constant_values=np.nan
    )
    return sliding_window_view(padded, len(monthly_matrix), axis=0).transpose(0, 2, 1)


def _remove_spikes(monthly_matrix: np.ndarray, max_spike: float) -> np.ndarray:
    """Replace spikes with NaN. Values at either end or next to a gap lack a neighbour and are kept."""
    previous, _, following = _build_lags_and_leads(monthly_matrix, 1, 1)
    too_high = monthly_matrix > np.maximum(previous, following) + max_spike
    too_low = monthly_matrix < np.minimum(previous, following) - max_spike
    return np.where(too_high | too_low, np.nan, monthly_matrix)


def fit_local_projections(
    monthly_matrix: np.ndarray, max_horizon: int, min_months: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit all horizons in one batch and return their sample sizes and ``ESTIMATE_COLUMNS`` (NaN if not estimable).

    ``monthly_matrix`` has one row per month of rate, inflation and unemployment, with NaN for missing values.
    """
    rate = monthly_matrix[:, :1]
    outcomes = monthly_matrix[:, 1:]
    controls = np.hstack(
        [
            np.ones_like(rate),
            outcomes,
            *_build_lags_and_leads(monthly_matrix, LAGS, 0)[:LAGS],
        ]
    )
    outcome_leads = _build_lags_and_leads(outcomes, 0, max_horizon)
    targets = np.concatenate(
        [np.broadcast_to(rate, (*outcome_leads.shape[:2], 1)), outcome_leads], axis=2
    )

    valid_mask = np.isfinite(targets.sum(axis=2) + controls.sum(axis=1))
    months_used = valid_mask.sum(axis=1)
    horizons = np.flatnonzero(months_used >= min_months)
    valid_mask = valid_mask[horizons, :, None]
    controls = np.where(valid_mask, controls, 0.0)
    targets = np.where(valid_mask, targets[horizons], 0.0)

    # Partial out the controls from both sides, leaving a regression on the shock alone (Frisch-Waugh theorem).
    controls_t = controls.transpose(0, 2, 1)
    residualised = targets - controls @ (
        np.linalg.pinv(controls_t @ controls, 1e-12, hermitian=True)
        @ (controls_t @ targets)
    )
    shock_sum_squares = (residualised[:, :, 0] ** 2).sum(axis=1)
    has_shock = shock_sum_squares > 1e-9
    shock, residualised_outcomes = np.split(residualised[has_shock], [1], axis=2)
    shock_sum_squares = shock_sum_squares[has_shock, None]

    responses = (shock * residualised_outcomes).sum(axis=1) / shock_sum_squares
    residuals = residualised_outcomes - shock * responses[:, None, :]
    std_errors = np.sqrt(((shock * residuals) ** 2).sum(axis=1)) / shock_sum_squares
    estimates = np.full((max_horizon + 1, len(ESTIMATE_COLUMNS)), np.nan)
    estimates[horizons[has_shock]] = np.hstack([responses, std_errors])
    return months_used, estimates
