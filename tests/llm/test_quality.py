"""Tests for quality scoring. All high- and low-quality texts are synthetic."""

import numpy as np
import pytest

from seriesflow.llm.additive_model import fit_additive_model
from seriesflow.llm.quality import (
    FEATURES,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from seriesflow.llm.training import clean_binary_labels, logistic, sample_texts
from tests.llm.samples import (
    documents,
    generate_text,
    table,
    collect_sorted,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_additive_model_recovers_feature_shape_functions():
    rng = np.random.default_rng(0)
    features = rng.uniform(-3, 3, (20_000, 3))
    true_effects = [2 * np.sin(features[:, 0]), np.where(features[:, 1] > 1, 1.5, -0.5)]
    model = fit_additive_model(
        features, rng.random(20_000) < logistic(sum(true_effects)), pairs=0, cycles=150
    )
    learned_effects = model.contributions(features)
    assert np.std(learned_effects[0] - true_effects[0]) < 0.2
    assert np.std(learned_effects[1] - true_effects[1]) < 0.25
    assert np.std(learned_effects[2]) < 0.1


def test_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(1).normal(size=(6000, 5))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:4000], labels[:4000], pairs) for pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        np.mean((main_effects_model.score(features[4000:]) > 0.5) == labels[4000:])
        < 0.6
    )
    assert (
        np.mean((pairwise_model.score(features[4000:]) > 0.5) == labels[4000:]) > 0.95
    )


def test_features_match_hand_computed_values():
    actual = dict(
        zip(FEATURES, extract_text_features([b"Go go 12.\n\nGo go 12.\n#bye"])[0])
    )
    expected = {"upper_case": 2 / 25, "digits": 4 / 25, "symbols": 1 / 25}
    expected |= {"short_words": 6 / 7, "distinct_words": 3 / 7}
    expected |= {
        "top_word": 4 / 7,
        "doubled_words": 2 / 7,
        "repeated_lines": 9 / 22,
        "finished_lines": 18 / 22,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def make_document_text(doc_id: int) -> str:
    """Generate a document's text. Two in five are low quality: one repeated word, or symbol-separated words."""
    doc_words = words(20 + doc_id % 90, doc_id)
    return (
        [" ".join(doc_words[:1] * len(doc_words)), " ### ".join(doc_words)][doc_id % 5]
        if doc_id % 5 < 2
        else " ".join(doc_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(n, make_document_text(n)) for n in [*range(400), 1, 2]] + [(None, "x")]
    )
    labels = [(n, int(n % 5 >= 2)) for n in [*range(400), 3, 9000]] + [
        (None, 1),
        (4, None),
        (5, 1),
        (6, 7),
    ]
    return train_quality_model(
        with_conflicting_columns(docs),
        with_conflicting_columns(table(spark, LABELS_SCHEMA, labels)),
        max_rows=300,
    )


def test_classifies_unseen_texts_correctly(spark, model):
    scored = score_quality(
        documents(spark, [(n, make_document_text(n)) for n in range(1000, 1300)]), model
    )
    assert scored.filter("(score >= 0.7) != (doc_id % 5 >= 2)").collect() == []


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(200_000, 1)),
        (4, f"{generate_text(500, 1)}{' w123456' * 200_000}"),
    ]
    rows += [(None, "é")] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    scored = score_quality(docs, model)
    (
        null_score,
        empty_score,
        long_score,
        repetitive_score,
        first_dup_score,
        second_dup_score,
    ) = (row[1] for row in collect_sorted(scored.select("doc_id", "score")))
    assert scored.columns == docs.columns
    assert 0 <= null_score == empty_score <= 1 and first_dup_score == second_dup_score
    assert repetitive_score < 0.7 < long_score


def test_empty_tables(spark, model):
    empty = documents(spark, [])
    assert score_quality(empty, model).collect() == []
    untrained = train_quality_model(empty, table(spark, LABELS_SCHEMA, []))
    assert (
        score_quality(documents(spark, [(1, "text")]), untrained).first().score == 0.5
    )


def test_drops_invalid_and_conflicting_labels(spark):
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, 2), (None, 1)],
    )
    assert collect_sorted(clean_binary_labels(labels, "quality")) == [(1, 1), (2, 0)]


def test_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, [(n, "text") for n in range(2000)])
    partitionings = docs, docs.repartition(7)
    first, second = (
        collect_sorted(sample_texts(df, df.select("doc_id"), 50, seed=1))
        for df in partitionings
    )
    assert len(first) == 50 and first == second
