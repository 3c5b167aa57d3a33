"""Shared training utilities: deterministic folds, bounded sampling and the logistic function."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.runtime import materialize


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deterministic_uniform(*columns: Column | str, seed: int) -> Column:
    """Hash the columns and seed to a uniform value in [0, 1), so that task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def clean_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping values other than 0 and 1 and ids with conflicting labels."""
    int_labels = labels.select("doc_id", F.col(column).cast("int").alias("label"))
    return (
        int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def sample_texts(
    docs: DataFrame, candidates: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Deterministically sample at most ``max_rows`` ids from ``candidates``, which must be unique by ``doc_id``.

    Adds their ``text`` as binary. Only ids present in ``docs`` are sampled. The sample is bounded and can be
    broadcast, so no text is shuffled.
    """
    eligible_df = materialize(
        candidates.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        "trainable",
    )
    sample_key = deterministic_uniform("doc_id", seed=seed)
    num_eligible = eligible_df.count()
    if num_eligible > max_rows:
        # Pre-filter to keep the final top-k selection small, regardless of the number of partitions.
        eligible_df = (
            eligible_df.filter(sample_key < (2 * max_rows + 100) / num_eligible)
            .orderBy(sample_key, "doc_id")
            .limit(max_rows)
        )
    return docs.select("doc_id", F.col("text").cast("binary")).join(
        F.broadcast(eligible_df), "doc_id"
    )


def logistic(margins: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-x))`` without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
