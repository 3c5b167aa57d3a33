"""Per-entity least-squares regressions, solved in closed form from moments computed in a single aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.domain import INFLATION_TARGET, MEASURES, UNEMPLOYMENT_TARGET
from seriesflow.functions.aggregates import has_multiple_values
from seriesflow.functions.dates import decade
from seriesflow.operators.selection import drop_incomplete_rows

# Two regressors are treated as collinear if their squared correlation exceeds this threshold.
MAX_SQUARED_CORRELATION = 0.9999


def fit_tradeoff_lines(view: DataFrame, min_points: int = 3) -> DataFrame:
    """Regress inflation on unemployment per entity and decade. Estimates are null if the data is insufficient."""
    can_fit = (F.count("*") >= min_points) & has_multiple_values("unemployment")
    regression_columns = ("cpi_yoy", "unemployment")
    return (
        drop_incomplete_rows(view, list(regression_columns))
        .groupBy("entity_id", decade("obs_date").alias("decade"))
        .agg(
            F.count("*").alias("points"),
            F.when(can_fit, F.regr_intercept(*regression_columns)).alias("intercept"),
            F.when(can_fit, F.regr_slope(*regression_columns)).alias("slope"),
            F.when(
                can_fit & has_multiple_values("cpi_yoy"), F.regr_r2(*regression_columns)
            ).alias("r_squared"),
        )
    )


def fit_policy_rules(view: DataFrame, min_points: int = 24) -> DataFrame:
    """Regress each entity's policy rate on the deviations of inflation and unemployment from their targets.

    The intercept is the neutral rate, and ``implied_rate`` is the fitted rate at the latest complete observation.
    Estimates are null if there are too few observations or the regressors are constant or collinear.
    """
    points = drop_incomplete_rows(view, MEASURES).selectExpr(
        "entity_id",
        "obs_date",
        "double(fed_funds_rate) AS rate",
        f"double(cpi_yoy) - {INFLATION_TARGET} AS prices",
        f"double(unemployment) - {UNEMPLOYMENT_TARGET} AS jobs",
    )
    moments = points.groupBy("entity_id").agg(
        F.count("*").alias("points"),
        (has_multiple_values("prices") & has_multiple_values("jobs")).alias(
            "inputs_vary"
        ),
        *[F.avg(name).alias(f"mean_{name}") for name in ("rate", "prices", "jobs")],
        *[F.var_pop(name).alias(f"var_{name}") for name in ("prices", "jobs")],
        *[
            F.covar_pop("rate", name).alias(f"rate_with_{name}")
            for name in ("prices", "jobs")
        ],
        *[
            F.max_by(name, "obs_date").alias(f"last_{name}")
            for name in ("prices", "jobs")
        ],
        F.covar_pop("prices", "jobs").alias("overlap"),
    )
    can_fit = (
        f"points >= {min_points} AND inputs_vary "
        f"AND overlap * overlap <= {MAX_SQUARED_CORRELATION} * var_prices * var_jobs"
    )
    return (
        moments.selectExpr(
            "*",
            f"if({can_fit}, var_prices * var_jobs - overlap * overlap, NULL) AS determinant",
        )
        .selectExpr(
            "*",
            "try_divide(rate_with_prices * var_jobs - rate_with_jobs * overlap, determinant) AS inflation_weight",
            "try_divide(rate_with_jobs * var_prices - rate_with_prices * overlap, determinant) AS unemployment_weight",
        )
        .selectExpr(
            "*",
            "mean_rate - inflation_weight * mean_prices - unemployment_weight * mean_jobs AS neutral_rate",
        )
        .selectExpr(
            "entity_id",
            "points",
            "neutral_rate",
            "inflation_weight",
            "unemployment_weight",
            "neutral_rate + inflation_weight * last_prices + unemployment_weight * last_jobs AS implied_rate",
        )
    )
