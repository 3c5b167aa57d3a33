"""Tests for the named corpus queries, run against the sample tables."""

import base64
import hashlib
import re

import duckdb
import numpy as np
import pandas as pd
import pytest

from seriesflow.llm import queries, queries_sql
from tests.comparison import assert_same_table
from tests.plans import UNSCALABLE_OPERATOR_PATTERN, capture_plans

PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow|ExistingRDD")


def read_input_table(input_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{input_dir}/{name}.parquet")


def run(spark, query, input_dir: str, native: bool = False):
    """Run the query, validate the physical plans of all its jobs, and return the result as an Arrow table."""
    result, plans = capture_plans(spark, lambda: query(spark, input_dir).toArrow())
    assert plans and not any(map(UNSCALABLE_OPERATOR_PATTERN.search, plans))
    assert any(map(PYTHON_OPERATOR_PATTERN.search, plans)) != native
    return result


@pytest.mark.parametrize(
    ("query", "sql", "native"),
    [
        (queries.duplicate_components, queries_sql.DUPLICATE_COMPONENTS_SQL, False),
        (queries.contamination_report, queries_sql.CONTAMINATION_REPORT_SQL, True),
    ],
    ids=["duplicates", "contamination"],
)
def test_exact_queries_match_reference_sql(
    spark, larger_sample_dir, query, sql, native
):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{larger_sample_dir}/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(sql).to_arrow_table()
    assert set(expected.columns[-1].to_pylist()) == {True, False}
    assert_same_table(run(spark, query, larger_sample_dir, native), expected)


def test_archive_round_trip_preserves_all_pages(spark, larger_sample_dir):
    pages = run(spark, queries.archive_round_trip, larger_sample_dir).to_pandas()
    pages = pages.merge(
        read_input_table(larger_sample_dir, "pages"), "outer", validate="one_to_one"
    )
    payloads = [html.encode() for html in pages.html]
    assert list(pages.payload_bytes) == list(map(len, payloads))
    assert list(pages.payload_digest) == [
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for payload in payloads
    ]
    assert pages.segments.max() > 1


def test_neighbour_search_recall_is_at_least_90_percent(spark, largest_sample_dir):
    result = run(spark, queries.nearest_embeddings, largest_sample_dir).to_pandas()
    embeddings = read_input_table(largest_sample_dir, "embeddings")
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    exact_pairs = {
        (ids[row], vec_id)
        for row in np.flatnonzero(ids % 20 == 0)
        for vec_id in ids[np.argsort(-scores[row])[:20]]
    }
    assert len(result) == len(exact_pairs)
    assert len(exact_pairs & set(zip(result.query_id, result.vec_id))) >= 0.9 * len(
        exact_pairs
    )


def test_adding_shard_moves_rows_only_to_new_shard(spark, larger_sample_dir):
    shards = run(spark, queries.document_shards, larger_sample_dir).to_pandas()
    assert sorted(shards.doc_id) == sorted(
        read_input_table(larger_sample_dir, "documents").doc_id
    )
    assert set(shards.shard) == set(range(16))
    assert set(shards.grown_shard[shards.grown_shard != shards.shard]) == {16}


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, largest_sample_dir, tmp_path, query, label
):
    scores = run(spark, query, largest_sample_dir).to_pandas()
    labels = read_input_table(largest_sample_dir, "labels")
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().mean() >= 0.9

    labels.loc[labels.doc_id.isin(held_out.doc_id), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    read_input_table(largest_sample_dir, "documents")[["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    assert query(spark, str(tmp_path)).toPandas().equals(scores)


def test_identifies_language_of_held_out_documents(spark, larger_sample_dir):
    predictions = run(spark, queries.document_languages, larger_sample_dir).to_pandas()
    held_out = predictions[predictions.held_out].merge(
        read_input_table(larger_sample_dir, "documents")
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98


def test_training_mix_matches_temperature_scaled_shares(spark, larger_sample_dir):
    mixed = run(spark, queries.training_mix, larger_sample_dir, native=True).to_pandas()
    for dimension, target in queries.MIX_TARGETS.items():
        weights = mixed.groupby(dimension).n_tokens.sum() ** target.exponent
        sampled_shares = (mixed.n_tokens * mixed.probability).groupby(
            mixed[dimension]
        ).sum() / mixed.n_tokens.sum()
        assert len(weights) > 2
        assert list(sampled_shares) == pytest.approx(
            list(queries.MIX_FRACTION * weights / weights.sum()), rel=0.01
        )
