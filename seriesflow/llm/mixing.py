"""Corpus sampling to target token shares by iterative proportional fitting (Deming and Stephan, 1940).

Token counts are aggregated into one cell per combination of source, language, topic or any other dimensions. Each
cell's sampling probability is then raked: rescaled to match each dimension's targets in turn until it converges.
Only the aggregates are shuffled, so a skewed source costs no more than a small one.

Only DataFrame functions are used.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriesflow.llm.joins import broadcast_if_small
from seriesflow.llm.training import deterministic_uniform
from seriesflow.runtime import materialize

ITERATIONS_PER_CHECKPOINT = 3

# Lowercase keywords used to infer a topic for corpora without a topic column.
TOPIC_KEYWORDS = {
    "legal": ("license", "licence", "copyright", "all rights reserved"),
    "web": ("http://", "https://", "www.", "@"),
}
DEFAULT_TOPIC = "general"


@dataclass(frozen=True)
class TemperatureTarget:
    """Target shares proportional to the observed shares raised to ``exponent``: 1 preserves them, 0 is uniform."""

    exponent: float


# A temperature rule or a weight per value. Weights are normalized to sum to 1 over the values that have tokens.
Target = TemperatureTarget | Mapping[str | None, float]


def with_topic(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add or replace ``topic``: the first topic with a keyword anywhere in the text, defaulting to ``general``."""
    lowercase_text = F.col("topic")
    topic_cases = [
        F.when(reduce(operator.or_, map(lowercase_text.contains, phrases)), topic)
        for topic, phrases in keywords.items()
    ]
    return docs.withColumn("topic", F.lower("text")).withColumn(
        "topic", F.coalesce(*topic_cases, F.lit(DEFAULT_TOPIC))
    )


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words, as a proxy when tokenizer counts are unavailable."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _cell_key(targets: Mapping[str, Target]) -> Column:
    """Build the cell join key as a struct, so that it matches even when its fields are null."""
    return F.struct(
        *[F.col(name).cast("string").alias(name) for name in targets]
    ).alias("cell")


def _dimension_window(dimension: str) -> WindowSpec:
    return Window.partitionBy(F.col("cell")[dimension])


def _target_shares(cells: DataFrame, dimension: str, target: Target) -> DataFrame:
    """Return the target ``(value, share)`` for each value of a dimension."""
    marginals = cells.groupBy(F.col("cell")[dimension].alias("value")).agg(
        F.sum("tokens").alias("tokens")
    )
    if isinstance(target, TemperatureTarget):
        weight = F.pow("tokens", F.lit(float(target.exponent)))
    else:
        if any(not share >= 0 for share in target.values()):
            raise ValueError(f"The weights of {dimension} must not be negative")
        weight_cases = [
            F.when(F.col("value").eqNullSafe(value), float(share))
            for value, share in target.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    weight = F.when(F.col("tokens") > 0, weight).otherwise(0.0)
    total_weight = marginals.agg(F.sum(weight)).scalar()
    return marginals.select(
        "value",
        F.coalesce(F.try_divide(weight, total_weight), F.lit(0.0)).alias("share"),
    )


def _run_raking_iteration(cells: DataFrame, dimensions: list[str]) -> DataFrame:
    """Rescale to each dimension's targets in reverse order, so the first takes precedence if targets conflict."""
    cells = cells.withColumn("previous", F.col("probability"))
    for i, dimension in reversed(list(enumerate(dimensions))):
        expected_tokens = F.sum(F.col("tokens") * F.col("probability")).over(
            _dimension_window(dimension)
        )
        factor = F.coalesce(
            F.try_divide(F.col("wanted")[i], expected_tokens), F.lit(0.0)
        )
        cells = cells.withColumn(
            "probability", F.least(F.col("probability") * factor, F.lit(1.0))
        )
    return cells


def rake_sampling_probabilities(
    docs: DataFrame,
    targets: Mapping[str, Target],
    fraction: float,
    tokens_col: str = "n_tokens",
    tolerance: float = 1e-3,
    max_sweeps: int = 300,
) -> DataFrame:
    """Fit per-cell probabilities that sample ``fraction`` of all tokens in the target shares.

    Returns one ``(cell, tokens, probability)`` row per cell.

    ``targets`` has one entry per dimension column. Null is treated as a regular value, and values without a weight
    are not sampled. Null and negative token counts are treated as 0. Probabilities are capped at 1, so a value with
    too few tokens is fully sampled and falls short of its target. Raking converges when an iteration changes less
    than ``tolerance`` of the token budget, and raises ``RuntimeError`` if that takes more than ``max_sweeps``.
    """
    if not targets or not 0 < fraction <= 1:
        raise ValueError("Give at least one dimension, and a fraction in (0, 1]")
    token_counts = docs.select(
        _cell_key(targets), F.greatest(F.col(tokens_col), F.lit(0)).alias("tokens")
    )
    cell_totals = materialize(
        token_counts.groupBy("cell").agg(F.sum("tokens").alias("tokens")), "cells"
    )
    budget = fraction * float(cell_totals.agg(F.sum("tokens")).first()[0] or 0)

    cells = cell_totals.withColumns(
        {
            "probability": F.lit(float(fraction)),
            "wanted": F.array().cast("array<double>"),
        }
    )
    for dimension, target in targets.items():
        shares = _target_shares(cell_totals, dimension, target)
        cells = cells.join(shares, F.col("cell")[dimension].eqNullSafe(F.col("value")))
        cells = cells.withColumn(
            "wanted", F.array_append("wanted", F.col("share") * budget)
        ).drop("value", "share")

    for _ in range(0, max_sweeps, ITERATIONS_PER_CHECKPOINT):
        for _ in range(ITERATIONS_PER_CHECKPOINT):
            cells = _run_raking_iteration(cells, list(targets))
        cells = materialize(cells, "raking")
        token_delta = (
            cells.selectExpr("sum(tokens * abs(probability - previous))").first()[0]
            or 0
        )
        if token_delta <= tolerance * budget:
            return cells.select("cell", "tokens", "probability")
    raise RuntimeError(f"Raking did not settle in {max_sweeps} sweeps")


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    fraction: float,
    tokens_col: str = "n_tokens",
    seed: int = 0,
) -> DataFrame:
    """Add each row's calibrated ``probability`` (see ``rake_sampling_probabilities``) and a ``sampled`` flag.

    The random draw depends only on ``doc_id`` and ``seed``, so runs are reproducible. Rows with the same id are
    all counted and share one draw, as do all rows with a null id. Existing columns with these two names are replaced
    and all others are preserved. Empty input produces empty output; if there are no tokens, nothing is sampled.
    """
    probabilities = broadcast_if_small(
        rake_sampling_probabilities(docs, targets, fraction, tokens_col).select(
            "cell", "probability"
        )
    )
    is_sampled = deterministic_uniform("row.doc_id", seed=seed) < F.col("probability")
    return (
        docs.select(_cell_key(targets), F.struct("*").alias("row"))
        .join(probabilities, "cell")
        .select(
            F.col("row")
            .withField("probability", F.col("probability"))
            .withField("sampled", is_sampled)
            .alias("row")
        )
        .select("row.*")
    )
