"""Huber regression of inflation on unemployment per decade, pooled across all entities.

All decades are fitted together. Each pass over the data evaluates several candidate fits per decade and returns
their loss, gradient and Hessian sums. Candidate steps range from iteratively reweighted least squares (IRLS), which
guarantees descent, to Newton's method, which converges quickly, so only a few passes are needed.
"""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from seriesflow.functions.aggregates import has_multiple_values
from seriesflow.functions.dates import decade
from seriesflow.operators.selection import drop_incomplete_rows
from seriesflow.runtime import cached, create_small_dataframe
from seriesflow.schemas import build_schema

# Weight of the outliers in each candidate step's Hessian: 1 gives IRLS, and 0 would give Newton's method.
OUTLIER_CURVATURES = (1.0, 0.4, 0.15, 0.05, 0.01, 1e-3, 1e-4, 1e-6)

# A decade's fit has converged when the relative loss improvement in a pass falls below this threshold.
TOLERANCE = 1e-8
MAX_PASSES = 200

TRIALS = build_schema(decade=IntegerType(), intercept=DoubleType(), slope=DoubleType())
FITS = build_schema(
    decade=IntegerType(),
    points=LongType(),
    intercept=DoubleType(),
    slope=DoubleType(),
    mean_loss=DoubleType(),
)


def robust_tradeoff_lines(view: DataFrame) -> DataFrame:
    """Fit a Huber regression (threshold 1) for each decade with at least two distinct unemployment values."""
    # Deduplicate points and weight them by count, so each pass scans far fewer rows than the view contains.
    weighted_points = (
        drop_incomplete_rows(view, ["cpi_yoy", "unemployment"])
        .select(
            decade("obs_date").alias("decade"),
            F.expr("double(unemployment) AS x"),
            F.expr("double(cpi_yoy) AS y"),
        )
        .groupBy("decade", "x", "y")
        .agg(F.count("*").alias("n"))
    )
    with cached(weighted_points) as points:
        fits = _minimise_loss(points)
    return create_small_dataframe(
        view.sparkSession, [[fit[name] for name in FITS.names] for fit in fits], FITS
    )


def _minimise_loss(points: DataFrame) -> list[Row]:
    """Minimise each decade's mean Huber loss, starting from a horizontal line at the approximate median."""
    median = F.percentile_approx("y", 0.5, accuracy=100)
    decade_stats = points.groupBy("decade").agg(
        median.alias("middle"), has_multiple_values("x").alias("sloped")
    )
    candidates = [
        (row.decade, row.middle, 0.0) for row in decade_stats.filter("sloped").collect()
    ]
    best_fits: dict[int, Row] = {}
    for _ in range(MAX_PASSES):
        if not candidates:
            break
        selected_fits = _select_best_candidates(points, candidates)
        candidates = []
        for fit in selected_fits:
            previous_loss = (
                best_fits[fit.decade].mean_loss if fit.decade in best_fits else np.inf
            )
            if fit.mean_loss < previous_loss:
                best_fits[fit.decade] = fit
            if fit.mean_loss * (1 + TOLERANCE) + 1e-14 < previous_loss:
                candidates += _generate_candidates(fit)
    if candidates:
        raise RuntimeError(f"The robust fit did not settle in {MAX_PASSES} passes")
    return list(best_fits.values())


def _select_best_candidates(
    points: DataFrame, candidates: list[tuple[int, float, float]]
) -> list[Row]:
    """Return the lowest-loss candidate for each decade, with its gradient and Hessian terms.

    There are few decades, so it is safe to broadcast the candidates and collect the results to the driver.
    """
    candidates_df = create_small_dataframe(points.sparkSession, set(candidates), TRIALS)

    def build_moments_sql(weight: str, count: int) -> str:
        return f"array({', '.join(f'sum(n * {weight}{power})' for power in ('', ' * x', ' * x * x')[:count])})"

    scored_df = (
        points.join(F.broadcast(candidates_df), "decade")
        .selectExpr("*", "y - intercept - slope * x AS r")
        .groupBy(*TRIALS.names)
        .agg(
            F.sum("n").alias("points"),
            F.expr(
                "sum(n * if(abs(r) <= 1, r * r / 2, abs(r) - 0.5)) / sum(n) AS mean_loss"
            ),
            F.expr(build_moments_sql("greatest(-1D, least(1D, r))", 2)).alias("pull"),
            F.expr(build_moments_sql("if(abs(r) <= 1, 1D, 0D)", 3)).alias(
                "inlier_curvature"
            ),
            F.expr(build_moments_sql("if(abs(r) <= 1, 0D, 1 / abs(r))", 3)).alias(
                "outlier_curvature"
            ),
        )
    )
    fits_by_loss_desc = sorted(scored_df.collect(), key=lambda fit: -fit.mean_loss)
    return list({fit.decade: fit for fit in fits_by_loss_desc}.values())


def _generate_candidates(fit: Row) -> list[tuple[int, float, float]]:
    candidates = []
    for outlier_weight in OUTLIER_CURVATURES:
        sum_w, sum_wx, sum_wxx = np.add(
            fit.inlier_curvature, np.multiply(outlier_weight, fit.outlier_curvature)
        )
        step = np.linalg.lstsq(
            [[sum_w, sum_wx], [sum_wx, sum_wxx]], fit.pull, rcond=None
        )[0]
        candidates.append(
            (fit.decade, fit.intercept + float(step[0]), fit.slope + float(step[1]))
        )
    return candidates
