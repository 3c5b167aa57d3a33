"""Compute each entity's unemployment trend with the Hodrick-Prescott filter.

The filter solves a banded linear system over an entity's full history, which window functions cannot express.
Spark aggregates each history into an array, bounded in size by the date range, and tasks solve them in batches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.domain import UNEMPLOYMENT
from seriesflow.operators.selection import filter_by_series
from seriesflow.runtime import register_module_by_value

register_module_by_value(__name__)

# Standard smoothing parameter (lambda) for monthly data (Ravn and Uhlig, 2002).
MONTHLY_SMOOTHING = 129_600.0


def unemployment_trend(
    facts: DataFrame, smoothing: float = MONTHLY_SMOOTHING
) -> DataFrame:
    """Return each unemployment value with its ``trend``. Observations are treated as evenly spaced, ignoring gaps."""

    @F.arrow_udf("array<double>")
    def compute_trends(histories: pa.Array) -> pa.Array:
        lengths = histories.value_lengths().to_numpy()
        trend_values = solve_trends(histories.flatten().to_numpy(), lengths, smoothing)
        return pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(lengths)]), trend_values
        )

    return (
        filter_by_series(facts, [UNEMPLOYMENT])
        .filter("value IS NOT NULL")
        .groupBy("entity_id")
        .agg(F.expr("sort_array(collect_list(struct(obs_date, value))) AS history"))
        .withColumn(
            "trend", compute_trends(F.col("history.value").cast("array<double>"))
        )
        .select("entity_id", F.inline(F.arrays_zip("history", "trend")))
        .selectExpr(
            "entity_id", "history.obs_date", "history.value AS unemployment", "trend"
        )
    )


def solve_trends(
    values: np.ndarray, lengths: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute the Hodrick-Prescott trends of multiple series concatenated in ``values``.

    With D the second-difference operator, the cycle is D'z where (I / smoothing + DD') z = D values. The matrix
    is pentadiagonal with the same coefficients for every length, so all series share one factorisation. Forward
    and back substitution are vectorised across the series that are long enough at each step.
    """
    length_order = np.argsort(-lengths)
    offsets = (np.cumsum(lengths) - lengths)[length_order]
    equation_counts = lengths[length_order] - 2
    step_count = int(equation_counts.max(initial=0))
    active_counts = np.searchsorted(-equation_counts, -np.arange(step_count))
    pivots, subdiag1, subdiag2 = _factorize(step_count, smoothing)

    # Equation k is stored at index k + 2 within its series. The first two entries of each series stay zero,
    # so they also act as trailing padding for the previous series.
    z = np.zeros(len(values) + 2)
    for k in range(step_count):
        idx = offsets[: active_counts[k]] + k + 2
        z[idx] = (
            values[idx]
            - 2 * values[idx - 1]
            + values[idx - 2]
            - subdiag1[k] * z[idx - 1]
            - subdiag2[k] * z[idx - 2]
        )
    for k in reversed(range(step_count)):
        idx = offsets[: active_counts[k]] + k + 2
        z[idx] = (
            z[idx] / pivots[k]
            - subdiag1[k + 1] * z[idx + 1]
            - subdiag2[k + 2] * z[idx + 2]
        )
    return values - np.diff(z, 2)


def _factorize(
    size: int, smoothing: float
) -> tuple[list[float], list[float], list[float]]:
    """Factor the matrix with diagonals (1, -4, 6 + 1 / smoothing, -4, 1) as LDL'. Return D and L's two subdiagonals."""
    diagonal = 6 + 1 / smoothing
    pivots = [diagonal, diagonal - 16 / diagonal]
    subdiag1 = [0.0, -4 / diagonal]
    subdiag2 = [0.0, 0.0]
    for _ in range(size):
        subdiag2.append(1 / pivots[-2])
        subdiag1.append((-4 - subdiag1[-1]) / pivots[-1])
        pivots.append(diagonal - subdiag1[-1] ** 2 * pivots[-1] - subdiag2[-1])
    return pivots, subdiag1, subdiag2
