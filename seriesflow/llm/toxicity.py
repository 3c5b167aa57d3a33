"""Toxicity classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Unlabelled text is a mix of toxic and clean text. Given the toxic fraction (the class *prior*), the loss on clean
text is estimated as the loss on unlabelled text minus its toxic component. Overfitting drives this estimate below
zero, so training constrains it to be non-negative.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.batches import batch_by_size, iter_texts
from seriesflow.llm.joins import broadcast_if_small
from seriesflow.llm.training import logistic, sample_texts
from seriesflow.runtime import materialize

WORD_PATTERN = re.compile(r"\w+")

# A word's prefix of this length is added as a separate term, so that inflected forms share a feature.
STEM_LENGTH = 4

# Feature selection thresholds: the log-likelihood ratio of a term's overrepresentation in toxic texts, and the
# estimated toxic fraction of the texts that contain it.
MIN_EVIDENCE = 5.0
MIN_TOXIC_SHARE = 0.5

LEARNING_RATE = 0.1

# Each weight is initialized from its term's own counts, reduced by this many standard errors.
CONFIDENCE_MARGIN = 1.5

# L2 penalty toward each weight's initial value, relative to the influence of one confirmed text. It must be weak:
# many copies of one toxic text make its benign words look toxic too, and a few clean texts must be able to undo that.
WEIGHT_PENALTY = 0.03

# L2 penalty that keeps the bias near the prior. Without it, the bias would decrease until all gradients vanished.
BIAS_PENALTY = 0.1


def terms_of(text: bytes) -> np.ndarray:
    """Return the sorted 32-bit hashes of a text's distinct lowercased words and stems."""
    words = set(WORD_PATTERN.findall(text.decode(errors="replace").lower()))
    terms = words | {
        f"{word[:STEM_LENGTH]}-" for word in words if len(word) > STEM_LENGTH
    }
    return np.sort(
        np.fromiter(
            map(zlib.crc32, map(str.encode, terms)), np.uint32, len(terms)
        ).view(np.int32)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model: a text's log-odds are ``bias`` plus the ``weights`` of its terms in the sorted ``vocabulary``."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        rows, columns = _find_term_occurrences(
            pa.array(map(terms_of, texts), pa.list_(pa.int32())), self.vocabulary
        )
        return logistic(
            self.bias + np.bincount(rows, self.weights[columns], len(texts))
        )


def _find_term_occurrences(
    terms: pa.ListArray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each in-vocabulary term."""
    vocab_indices = (
        pc.index_in(terms.flatten(), pa.array(vocabulary, pa.int32()))
        .fill_null(-1)
        .to_numpy()
    )
    rows = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
    return rows[vocab_indices >= 0], vocab_indices[vocab_indices >= 0]


def compute_risk_gradients(
    margins: np.ndarray, confirmed: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient with respect to each row's margin.

    This is the gradient of the prior-corrected risk while the estimated risk on clean text is non-negative.
    Otherwise it is the negated gradient of that estimate, so that descent raises it again. The sigmoid loss is
    bounded, which limits the impact of an overestimated prior.
    """
    toxic_weights = np.where(confirmed, prior / confirmed.sum(), 0)
    clean_weights = np.where(confirmed, -toxic_weights, 1 / (~confirmed).sum())
    probabilities = logistic(margins)
    sigmoid_grad = probabilities * (1 - probabilities)
    return (
        -clean_weights * sigmoid_grad
        if clean_weights @ probabilities < 0
        else (clean_weights - toxic_weights) * sigmoid_grad
    )


def _minimise_risk(
    sample: pa.Table, initial_model: ToxicityModel, prior: float, steps: int
) -> ToxicityModel:
    """Run full-batch Adam with learning rate decay. Weights stay non-negative so benign text cannot mask toxicity."""
    confirmed = sample["confirmed"].to_numpy()
    vocabulary = initial_model.vocabulary
    rows, columns = _find_term_occurrences(sample["terms"].combine_chunks(), vocabulary)
    initial_params = np.append(initial_model.weights, initial_model.bias)
    penalties = prior * np.append(
        np.full(len(vocabulary), WEIGHT_PENALTY / confirmed.sum()), BIAS_PENALTY
    )
    params = initial_params.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        margin_grads = compute_risk_gradients(
            params[-1] + np.bincount(rows, params[columns], len(sample)),
            confirmed,
            prior,
        )
        gradient = np.append(
            np.bincount(columns, margin_grads[rows], len(vocabulary)),
            margin_grads.sum(),
        )
        gradient += penalties * (params - initial_params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = LEARNING_RATE * (1 - (step - 1) / steps)
        params -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return ToxicityModel(vocabulary, params[:-1], float(params[-1]))


def _clipped_log_odds(probability: np.ndarray | float) -> np.ndarray | float:
    """Return the log-odds, clipping the probability away from 0 and 1, where the sigmoid saturates."""
    probability = np.clip(probability, 1e-6, 0.98)
    return np.log(probability / (1 - probability))


def _text_digest() -> Column:
    """Return the MD5 digest of ``text`` as a deduplication key. Null is treated as empty."""
    return F.unhex(F.md5(F.coalesce(F.col("text").cast("binary"), F.lit(b"")))).alias(
        "digest"
    )


def _aggregate_distinct_texts(docs: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its minimum ``doc_id`` and its counts of rows, ids and confirmed ids."""
    confirmed_ids = confirmed.select(
        "doc_id", F.lit(True).alias("confirmed")
    ).distinct()
    count_exprs = [
        F.sum("count").alias("rows"),
        F.count("*").alias("ids"),
        F.count("confirmed").alias("confirmations"),
    ]
    return (
        docs.groupBy("doc_id", _text_digest())
        .count()
        .join(confirmed_ids, "doc_id", "left")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *count_exprs)
    )


def _sum_by_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the weights of the texts containing each term, as a partial aggregation in the Python worker."""
    for batch in batches:
        rows = zip(
            iter_texts(batch["text"]),
            batch["in_toxic"].to_numpy(),
            batch["in_unlabelled"].to_numpy(),
        )
        for chunk in batch_by_size(rows, lambda row: len(row[0])):
            texts, *weight_columns = zip(*chunk)
            terms_per_text = list(map(terms_of, texts))
            terms, term_indices = np.unique(
                np.concatenate(terms_per_text), return_inverse=True
            )
            sums = [
                np.bincount(
                    term_indices, np.repeat(weights, list(map(len, terms_per_text)))
                ).astype(float)
                for weights in weight_columns
            ]
            yield pa.record_batch([terms, *sums], ["term", "in_toxic", "in_unlabelled"])


def _term_counts(docs: DataFrame, distinct_texts: DataFrame) -> DataFrame:
    """Compute each term's document frequency among distinct confirmed texts and among all distinct texts.

    The weights of a text's rows sum to 1, so the lookup table only needs duplicated and confirmed texts.
    """
    lookup_df = distinct_texts.selectExpr(
        "digest", "rows", "confirmations > 0 AS confirmed"
    ).filter("rows > 1 OR confirmed")
    weight = 1 / F.coalesce("rows", F.lit(1))
    weight_columns = {
        "in_toxic": F.when(F.col("confirmed"), weight).otherwise(0.0),
        "in_unlabelled": weight,
    }
    return (
        docs.select(F.col("text").cast("binary"), _text_digest())
        .join(broadcast_if_small(lookup_df), "digest", "left")
        .withColumns(weight_columns)
        .select("text", *weight_columns)
        .mapInArrow(_sum_by_term, "term int, in_toxic double, in_unlabelled double")
        .groupBy("term")
        .agg(*[F.round(F.sum(name)).alias(name) for name in weight_columns])
    )


def _init_model(
    term_counts: DataFrame, num_toxic: int, num_unlabelled: int, prior: float
) -> ToxicityModel:
    """Select all terms significantly overrepresented in confirmed texts, and initialize each weight independently."""
    observed = F.col("in_toxic")
    expected = F.col("in_unlabelled") * (num_toxic / num_unlabelled)
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    is_mostly_toxic = prior * observed >= MIN_TOXIC_SHARE * expected
    selected_terms = term_counts.filter(
        (observed > expected) & is_mostly_toxic & (log_likelihood_ratio >= MIN_EVIDENCE)
    )
    toxic_share = (
        prior * (observed - CONFIDENCE_MARGIN * F.sqrt(observed)) / expected
    ).alias("share")
    term_table = selected_terms.select("term", toxic_share).toArrow().sort_by("term")
    terms, shares = (column.to_numpy() for column in term_table.columns)
    return ToxicityModel(
        terms,
        np.maximum(_clipped_log_odds(shares) - _clipped_log_odds(prior), 0),
        _clipped_log_odds(prior),
    )


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 50_000,
    steps: int = 400,
) -> ToxicityModel:
    """Train with the documents whose ``doc_id`` is in ``confirmed`` as positives, and all ``docs`` as unlabelled data.

    ``prior`` is the toxic fraction of ``docs``, including duplicates. Texts are deduplicated, and count as confirmed
    if any duplicate is. Spark counts terms over all texts and keeps all that pass feature selection. Only gradient
    descent uses samples, of at most ``max_confirmed`` and ``max_unlabelled`` untruncated texts. Sampling is
    deterministic, and only the selected terms are collected to the driver.

    Rows with null ids are excluded, and a duplicate id is sampled once. If no document is confirmed, the model
    predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share from 0 to 1")
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    distinct_texts = materialize(_aggregate_distinct_texts(docs, confirmed), "texts")
    num_toxic, num_unlabelled, num_ids, texts_per_toxic_id = distinct_texts.selectExpr(
        "count_if(confirmations > 0)",
        "count(*)",
        "sum(ids)",
        "try_divide(double(sum(CAST(confirmations / ids AS decimal(20, 18)))), sum(confirmations))",
    ).first()
    if not num_toxic:
        return ToxicityModel(
            np.zeros(0, np.int32), np.zeros(0), _clipped_log_odds(prior)
        )
    # Rescale the prior to distinct texts, estimating the distinct texts per toxic document from the confirmed ones.
    prior = min(prior * num_ids * texts_per_toxic_id / num_unlabelled, 1.0)
    initial_model = _init_model(
        _term_counts(docs, distinct_texts), num_toxic, num_unlabelled, prior
    )

    @F.arrow_udf("array<int>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return pa.array(map(terms_of, iter_texts(texts)), pa.list_(pa.int32()))

    def draw_sample(
        candidates: DataFrame, max_rows: int, is_confirmed: bool
    ) -> DataFrame:
        texts = sample_texts(
            docs, candidates.select("doc_id").distinct(), max_rows, seed=1
        )
        return texts.select(
            "doc_id",
            F.lit(is_confirmed).alias("confirmed"),
            extract_terms("text").alias("terms"),
        )

    sample = draw_sample(
        distinct_texts.filter("confirmations > 0"), max_confirmed, True
    )
    sample = sample.union(draw_sample(distinct_texts, max_unlabelled, False))
    sample = materialize(
        sample.groupBy("doc_id", "confirmed").agg(F.max("terms").alias("terms")),
        "terms",
    )

    @F.arrow_udf("array<int>")
    def filter_to_vocabulary(terms: pa.Array) -> pa.Array:
        rows, columns = _find_term_occurrences(terms, initial_model.vocabulary)
        return pa.ListArray.from_arrays(
            rows.searchsorted(np.arange(len(terms) + 1)),
            initial_model.vocabulary[columns],
        )

    filtered_sample = sample.withColumn(
        "terms", filter_to_vocabulary("terms")
    ).toArrow()
    sorted_sample = filtered_sample.sort_by(
        [("doc_id", "ascending"), ("confirmed", "ascending")]
    )
    return _minimise_risk(sorted_sample, initial_model, prior, steps)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column in [0, 1], computed only from each row's full ``text``, without a shuffle.

    Null and empty texts get the model's lowest score. All rows and other columns are preserved.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                value
                for batch in batch_by_size(iter_texts(texts))
                for value in model.score(batch)
            ],
            pa.float64(),
        )

    return docs.withColumn("score", score(F.col("text").cast("binary")))
