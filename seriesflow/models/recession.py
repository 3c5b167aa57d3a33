"""Nowcast recessions from unemployment, prices and the policy rate before the official flag is published.

A single logistic regression is pooled across all entities. Features are recent changes rather than levels,
which makes economies comparable. To avoid leakage, they never use future data or the recession flag.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.domain import SERIES_COLUMN_NAMES
from seriesflow.functions.aggregates import has_multiple_values
from seriesflow.functions.numbers import clip_symmetric
from seriesflow.operators.indicators import entity_date_window, pivot_series
from seriesflow.operators.selection import filter_by_series
from seriesflow.schemas import WIDE_KEY

# Lags for the change features, in rows.
UNEMPLOYMENT_LAGS = (1, 2, 3, 6)
RATE_LAGS = (1, 3)

# Clip per-row changes to this many percentage points to limit the impact of data entry errors.
FEATURE_CLIP_LIMIT = 1.0

NON_FEATURE_COLUMNS = [*WIDE_KEY, "label"]


def build_recession_features(facts: DataFrame) -> DataFrame:
    """Return the features and ``label`` (null if unknown) for each entity and date with an unemployment value."""
    window = entity_date_window()

    def average_change(column: str, lag: int) -> Column:
        return (F.col(column) - F.lag(column, lag).over(window)).cast("double") / lag

    features = {
        **{
            f"unemployment_{lag}": average_change("unemployment", lag)
            for lag in UNEMPLOYMENT_LAGS
        },
        **{f"rate_{lag}": average_change("fed_funds_rate", lag) for lag in RATE_LAGS},
        "price_slowdown": average_change("log_index", 3)
        - average_change("log_index", 12),
    }
    return (
        pivot_series(filter_by_series(facts, SERIES_COLUMN_NAMES))
        .filter("unemployment IS NOT NULL")
        .withColumn("log_index", F.log("cpi_index") * 100)
        .select(
            *WIDE_KEY,
            F.expr("int(is_recession >= 0.5 AND is_recession < 1.5) AS label"),
            *[
                clip_symmetric(F.coalesce(expr, F.lit(0.0)), FEATURE_CLIP_LIMIT).alias(
                    name
                )
                for name, expr in features.items()
            ],
        )
    )


@dataclass(frozen=True)
class RecessionClassifier:
    """Logistic regression with an intercept and one weight per feature. The untrained default predicts 0.5."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Predict the recession ``probability`` for each row."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return features_df.select(
            *NON_FEATURE_COLUMNS, (1 / (1 + F.exp(-log_odds))).alias("probability")
        )


def train_classifier(features_df: DataFrame) -> RecessionClassifier:
    """Fit the classifier on the labelled rows, or return an untrained one if either class is missing."""
    labelled_df = features_df.filter("label IS NOT NULL")
    if not labelled_df.agg(has_multiple_values("label")).first()[0]:
        return RecessionClassifier()
    feature_columns = [
        column for column in features_df.columns if column not in NON_FEATURE_COLUMNS
    ]
    train_df = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(labelled_df)
    # With few features, iteratively reweighted least squares (IRLS) needs far fewer passes than gradient descent.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=1e-3).fit(
        train_df
    )
    # Spark's floating-point summation order is nondeterministic; round to keep probabilities reproducible.
    weights = model.coefficients.toArray().round(6).tolist()
    return RecessionClassifier(
        round(model.intercept, 6), dict(zip(feature_columns, weights))
    )


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Return one row with the labelled row count, recession count and area under the ROC curve (AUC).

    The AUC is null unless both classes are present.
    """
    labelled_df = predictions.filter("label IS NOT NULL")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled_df
    )
    return labelled_df.agg(
        F.count("*").alias("labelled_cases"),
        F.expr("count_if(label = 1) AS recessions"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )
