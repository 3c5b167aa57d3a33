"""Tests for toxicity scoring. All insults are invented words."""

import random

import numpy as np
import pytest

from seriesflow.llm.toxicity import (
    compute_risk_gradients,
    score_toxicity,
    train_toxicity_model,
)
from seriesflow.llm.training import logistic
from tests.llm.samples import (
    documents,
    table,
    collect_sorted,
    with_conflicting_columns,
    words,
)

INSULTS = ["grobnik", "snarfle", "blorp", "zündel"]


def make_corpus(ids: range) -> list[tuple]:
    """Generate (doc_id, text) rows in which every tenth text contains one insult."""
    return [
        (
            n,
            " ".join(
                words(80, n, 3000) + [random.Random(n).choice(INSULTS)] * (n % 10 == 0)
            ),
        )
        for n in ids
    ]


def train_model(spark, prior: float, **sample_limits):
    docs = documents(
        spark,
        [
            *make_corpus(range(2000)),
            *make_corpus(range(30)),
            (None, "grobnik"),
            (-1, None),
        ],
    )
    confirmed = table(
        spark, "doc_id long", [*zip(range(0, 2000, 30)), (0,), (None,), (10**9,)]
    )
    return train_toxicity_model(
        with_conflicting_columns(docs),
        with_conflicting_columns(confirmed),
        prior,
        **sample_limits,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, 0.1)


def count_misclassified(spark, model) -> int:
    scored = score_toxicity(documents(spark, make_corpus(range(3000))), model)
    return scored.filter("(score >= 0.5) != (doc_id % 10 = 0)").count()


def test_classifies_unlabelled_and_unseen_texts_correctly(spark, model):
    assert count_misclassified(spark, model) == 0


def test_tolerates_bounded_samples_and_overestimated_prior(spark):
    assert (
        count_misclassified(
            spark, train_model(spark, 0.14, max_confirmed=50, max_unlabelled=1200)
        )
        <= 10
    )


def test_duplicated_toxic_text_does_not_make_benign_words_score_toxic(spark):
    rare_words = [f"r{i}" for i in range(40)]
    benign_rows = [(5000 + i, rare_words[i % 40]) for i in range(200)]
    duplicates = [
        (doc_id, " ".join([*rare_words, "grobnik"])) for doc_id in range(6000, 7000)
    ]
    confirmed = table(
        spark, "doc_id long", zip([*range(0, 5000, 30), *range(6000, 7000, 3)])
    )
    model = train_toxicity_model(
        documents(spark, make_corpus(range(5000)) + benign_rows + duplicates),
        confirmed,
        prior=1500 / 6200,
    )
    assert model.score([word.encode() for word in rare_words]).max() < 0.5
    assert model.score([word.encode() for word in INSULTS]).min() > 0.5


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["equal", "nearly equal"])
def test_duplicated_long_toxic_texts_do_not_evict_insults_from_vocabulary(
    spark, ending
):
    long_texts = [
        " ".join([*(f"{letter}{i}" for i in range(2500)), "grobnik"]) for letter in "rs"
    ]
    duplicates = [
        (doc_id, long_texts[doc_id % 2] + ending.format(doc_id))
        for doc_id in range(6000, 6600)
    ]
    confirmed = table(
        spark, "doc_id long", zip([*range(0, 3000, 30), *range(6000, 6600, 3)])
    )
    model = train_toxicity_model(
        documents(spark, make_corpus(range(3000)) + duplicates),
        confirmed,
        prior=900 / 3600,
    )
    assert count_misclassified(spark, model) == 0
    assert len(model.vocabulary) > 5000 if ending else len(model.vocabulary) < 100


def test_deduplicates_texts_and_adjusts_prior(spark, model):
    duplicates = [(doc_id, make_corpus(range(1))[0][1]) for doc_id in range(6000, 7500)]
    confirmed = table(
        spark, "doc_id long", zip([*range(30, 2000, 30), *range(6000, 7500, 3)])
    )
    model_with_duplicates = train_toxicity_model(
        documents(spark, make_corpus(range(2000)) + duplicates),
        confirmed,
        prior=1700 / 3500,
    )
    assert list(model_with_duplicates.vocabulary) == list(model.vocabulary)
    assert model_with_duplicates.bias == pytest.approx(model.bias, abs=0.1)


def test_rare_words_missing_from_unlabelled_sample_do_not_affect_scores(
    spark, no_broadcasts
):
    """Each rare word appears in four confirmed toxic texts and 26 clean texts."""
    rare_words = [f"r{i}" for i in range(16)]
    rare_word_by_id = {30 * n: rare_words[n % 16] for n in range(64)} | {
        4 * n + 1: rare_words[n % 16] for n in range(416)
    }
    docs = documents(
        spark,
        [
            (n, f"{text} {rare_word_by_id.get(n, '')}")
            for n, text in make_corpus(range(2000))
        ],
    )
    confirmed = table(spark, "doc_id long", zip(range(0, 2000, 30)))
    model = train_toxicity_model(docs, confirmed, prior=0.1, max_unlabelled=150)
    assert set(model.score([word.encode() for word in rare_words])) == set(
        model.score([b""])
    )
    assert count_misclassified(spark, model) == 0


def test_corrected_risk_gradients_match_finite_differences():
    is_confirmed = np.array([True, True, False, False, False])
    prior = 0.4

    def negative_class_risk(margins):
        return (
            logistic(margins[~is_confirmed]).mean()
            - prior * logistic(margins[is_confirmed]).mean()
        )

    def total_risk(margins):
        return prior * logistic(-margins[is_confirmed]).mean() + negative_class_risk(
            margins
        )

    def numerical_gradient(risk_fn, margins):
        return np.array(
            [
                (risk_fn(margins + delta) - risk_fn(margins - delta)) / 2e-6
                for delta in 1e-6 * np.eye(5)
            ]
        )

    normal_margins = np.array([1.0, -1, 0, 2, -2])
    overfitted_margins = np.array([3.0, 4, -3, -2, -4])
    assert (
        negative_class_risk(overfitted_margins)
        < 0
        < negative_class_risk(normal_margins)
    )
    assert compute_risk_gradients(normal_margins, is_confirmed, prior) == pytest.approx(
        numerical_gradient(total_risk, normal_margins), abs=1e-7
    )
    assert compute_risk_gradients(
        overfitted_margins, is_confirmed, prior
    ) == pytest.approx(
        -numerical_gradient(negative_class_risk, overfitted_margins), abs=1e-7
    )


def test_handles_edge_case_rows(spark, model):
    long_text = " ".join(words(300_000, 1, 3000))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} Blorp!"),
        (None, "ZÜNDEL"),
        (5, "snarfle"),
        (5, "snarfle"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scored = score_toxicity(docs, model)
    assert scored.columns == docs.columns
    predictions = collect_sorted(scored.selectExpr("doc_id", "int(round(score))"))
    assert predictions == [(1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (5, 1), (None, 1)]


def test_empty_tables(spark, model):
    empty = documents(spark, [])
    assert score_toxicity(empty, model).collect() == []
    assert train_toxicity_model(empty, empty, 0.2).score(
        [b"", b"grobnik"]
    ) == pytest.approx([0.2, 0.2])
