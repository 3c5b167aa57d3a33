"""An additive quality classifier that scores documents by summing table lookups on simple text statistics."""

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.additive_model import AdditiveModel, fit_additive_model
from seriesflow.llm.batches import batch_by_size, iter_texts
from seriesflow.llm.training import clean_binary_labels, sample_texts

# Each class defines one feature: the fraction of a text's UTF-8 bytes that belong to it.
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
WORD_AND_LINE_FEATURES = (
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "top_word",
    "doubled_words",
    "log_words_per_line",
    "repeated_lines",
    "finished_lines",
)
FEATURES = (*BYTE_CLASSES, *WORD_AND_LINE_FEATURES)

SHORT_WORD_BYTES = 3
SENTENCE_TERMINATORS = (b".", b"!", b"?", b'"')


def _word_and_line_features(text: bytes) -> tuple[float, ...]:
    words = text.lower().split()
    if not words:
        return (0.0,) * len(WORD_AND_LINE_FEATURES)
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    line_bytes = sum(map(len, lines))
    return (
        math.log1p(len(words)),
        math.log1p(word_lengths.sum() / len(words)),
        np.count_nonzero(word_lengths <= SHORT_WORD_BYTES) / len(words),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        math.log1p(len(words) / len(lines)),
        1 - sum(map(len, set(lines))) / line_bytes,
        sum(len(line) for line in lines if line.endswith(SENTENCE_TERMINATORS))
        / line_bytes,
    )


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Empty texts produce all zeros."""
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    byte_fractions = byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    class_fractions = [
        byte_fractions[:, list(class_bytes)].sum(axis=1)
        for class_bytes in BYTE_CLASSES.values()
    ]
    return np.column_stack(
        [*class_fractions, np.array([_word_and_line_features(text) for text in texts])]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 50_000,
    num_pairs: int = 4,
) -> AdditiveModel:
    """Fit a model with ``num_pairs`` interactions on a deterministic sample of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and the ``label_col`` column, where 1 means high quality. Features are extracted on the
    executors, so the texts are never collected to the driver. Null ids, null labels and conflicting labels are
    excluded, and duplicate ids count once. With no labels, the model scores every text 0.5.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = [
            row
            for batch in batch_by_size(iter_texts(texts))
            for row in extract_text_features(batch)
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    sample = (
        sample_texts(docs, clean_binary_labels(labels, label_col), max_rows, seed=2)
        .select("doc_id", "label", extract_features("text").alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, sample["label"].to_numpy(), num_pairs)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace ``score`` (0 to 1), computed only from each row's full ``text``, without a shuffle.

    Null texts are scored as empty texts, whose features are all 0. Feature values outside the training range fall
    into the outermost bins. All rows and other columns are preserved.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            value
            for batch in batch_by_size(iter_texts(texts))
            for value in model.score(extract_text_features(batch))
        ]
        return pa.array(scores, pa.float64())

    return docs.withColumn("score", score(F.col("text").cast("binary")))
