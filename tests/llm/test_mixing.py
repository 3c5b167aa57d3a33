import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.llm.mixing import (
    TemperatureTarget,
    sample_mixture,
    rake_sampling_probabilities,
    with_topic,
    word_count,
)
from tests.llm.samples import documents, table, collect_sorted, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"
TARGETS = {
    "source": {"s0": 2, "s1": 1, "s2": 1},
    "lang": {"l0": 0.5, "l1": 0.5},
    "topic": TemperatureTarget(0.5),
}


def generate_skewed_rows(count: int) -> list[tuple]:
    """Generate synthetic rows skewed toward one source, with language and topic correlated with the source."""
    rng, rows = random.Random(0), []
    for doc_id in range(count):
        source = rng.choices([0, 1, 2], [7, 2, 1])[0]
        language = rng.random() < 0.25 + 0.1 * source
        topic = rng.random() < 0.3 - 0.05 * source
        rows.append(
            (
                doc_id,
                f"s{source}",
                f"l{language:d}",
                f"t{topic:d}",
                rng.randrange(50, 150),
            )
        )
    return rows


def test_probabilities_match_iterative_proportional_fitting(spark):
    rows = generate_skewed_rows(3000)
    token_counts = np.zeros((3, 2, 2))
    for _, *cell, tokens in rows:
        token_counts[tuple(int(value[1]) for value in cell)] += tokens
    topic_weights = np.sqrt(token_counts.sum(axis=(0, 1)))
    fitted = token_counts.copy()
    for _ in range(200):
        for axis, shares in enumerate(
            [[0.5, 0.25, 0.25], [0.5, 0.5], topic_weights / topic_weights.sum()]
        ):
            marginals = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
            fitted *= (
                0.1
                * token_counts.sum()
                * np.reshape(shares, marginals.shape)
                / marginals
            )
    cells = rake_sampling_probabilities(
        table(spark, SCHEMA, rows), TARGETS, 0.1, tolerance=1e-8
    ).collect()
    assert len(cells) == 12
    for cell, tokens, probability in cells:
        assert tokens * probability == pytest.approx(
            fitted[tuple(int(value[1]) for value in cell)], rel=1e-6
        )


def test_sample_meets_targets_with_saturated_cells(spark, no_broadcasts):
    docs = table(spark, SCHEMA, generate_skewed_rows(30_000))
    mixed = sample_mixture(docs, TARGETS, 0.35).toPandas()
    sample = mixed[mixed.sampled]
    assert mixed.probability.max() == pytest.approx(1)
    assert sample.n_tokens.sum() / mixed.n_tokens.sum() == pytest.approx(0.35, abs=0.01)
    for dimension, target_shares in [
        ("source", [0.5, 0.25, 0.25]),
        ("lang", [0.5, 0.5]),
    ]:
        actual_shares = sample.groupby(dimension).n_tokens.sum() / sample.n_tokens.sum()
        assert list(actual_shares) == pytest.approx(target_shares, abs=0.015)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs = table(spark, SCHEMA, generate_skewed_rows(300))

    def collect_sampled_ids(df, seed):
        return collect_sorted(
            sample_mixture(df, {"source": TemperatureTarget(0)}, 0.2, seed=seed)
            .where("sampled")
            .select("doc_id")
        )

    assert (
        collect_sampled_ids(docs, 0)
        == collect_sampled_ids(docs.repartition(7), 0)
        != collect_sampled_ids(docs, 1)
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, "big", 450), (1, "big", 450), (2, "big", None), (3, "big", -5)]
    rows += [(None, None, 10), (4, "unlisted", 90), (5, "bare", 0)]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, source string, n_tokens long", rows)
    )
    mixed = sample_mixture(
        docs, {"source": {"big": 9, None: 1, "absent": 5, "bare": 5}}, 0.5
    )
    assert mixed.columns == docs.columns
    expected = [(1, 0.5), (1, 0.5), (2, 0.5), (3, 0.5), (4, 0.0), (5, 0.0), (None, 1.0)]
    assert collect_sorted(mixed.select("doc_id", F.round("probability", 9))) == expected


@pytest.mark.parametrize("rows", [[], [(1, "s0", "l0", "t0", 0)]])
def test_samples_nothing_when_input_has_no_tokens(spark, rows):
    assert [
        row.sampled
        for row in sample_mixture(table(spark, SCHEMA, rows), TARGETS, 0.5).collect()
    ] == [False] * len(rows)


def test_raises_when_raking_does_not_converge(spark):
    with pytest.raises(RuntimeError, match="did not settle"):
        rake_sampling_probabilities(
            table(spark, SCHEMA, generate_skewed_rows(300)),
            TARGETS,
            0.35,
            tolerance=1e-12,
            max_sweeps=3,
        )


def test_topics_and_word_counts(spark):
    rows = [
        (1, "See HTTPS://a.example for the License"),
        (2, "a\tb\nwww.c"),
        (3, None),
        (4, " "),
    ]
    rows += [(5, "x " * 200_000 + "@")]
    result = with_topic(with_conflicting_columns(documents(spark, rows))).select(
        "doc_id", "topic", word_count()
    )
    assert collect_sorted(result) == [
        (1, "legal", 5),
        (2, "web", 3),
        (3, "general", 0),
        (4, "general", 0),
        (5, "web", 200_001),
    ]
