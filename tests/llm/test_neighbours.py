import numpy as np
import pytest

from seriesflow.llm.neighbours import build_index, compute_recall, search
from seriesflow.llm.vantage_tree import TopKSearch, VantageTree
from tests.llm.samples import sort_rows, table, collect_sorted, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict[int, np.ndarray], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: float((vectors[query_id] * vector).sum())
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        nearest = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return sort_rows(rows)


def varied_norms(draw):
    return draw.normal(size=(900, 6)) * draw.lognormal(size=(900, 1))


def many_ties(draw):
    return draw.choice([-1.0, 1.0, 2.0], size=(900, 6))


def a_third_copies(draw):
    return draw.normal(size=(900, 6))[np.maximum(draw.permutation(900), 300)]


@pytest.mark.parametrize("make", [varied_norms, many_ties, a_third_copies])
def test_unrelaxed_search_is_exact_across_shards_and_blocks(spark, make):
    vectors = dict(enumerate(make(np.random.default_rng(0))))
    embeddings = table(spark, SCHEMA, vectors.items())
    index = build_index(embeddings, shard_numbers=1500, leaf_size=16)
    result = search(
        index, embeddings.filter("vec_id % 20 = 0"), k=10, relax=1, block_numbers=100
    )
    assert index.count() == 4
    assert collect_sorted(result) == brute_force_knn(vectors, range(0, 900, 20), 10)


def test_higher_relax_factor_prunes_more_and_lowers_recall():
    vectors = np.random.default_rng(1).normal(size=(6000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = VantageTree.from_bytes(
        VantageTree.build(np.arange(6000), vectors, 16).to_bytes()
    )
    exact, relaxed, aggressive = (
        TopKSearch(tree, np.arange(100), vectors[:100], 20, relax)
        for relax in (1, 2, 8)
    )

    def mean_recall(result: TopKSearch) -> float:
        return np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(exact.ids, result.ids)
            ]
        )

    assert (exact.ids == np.argsort(-vectors[:100] @ vectors.T)[:, 1:21]).all()
    assert aggressive.compared < relaxed.compared < exact.compared < 0.3 * 100 * 6000
    assert mean_recall(aggressive) < 0.9 < mean_recall(relaxed)


@pytest.mark.parametrize(("spread", "longest"), [(0, 1.2), (0, 1000), (0.5, 1)])
def test_relaxed_search_maintains_recall_with_uneven_norms(spread, longest):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(12, 64))[
        rng.integers(12, size=4000)
    ] + 0.25 * rng.normal(size=(4000, 64))
    vectors *= rng.lognormal(0, spread, (4000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors[-1] *= longest
    result = TopKSearch(
        VantageTree.build(np.arange(4000), vectors, 64),
        np.arange(100),
        vectors[:100],
        20,
        2,
    )
    scores = vectors[:100] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(np.argsort(-scores)[:, :20], result.ids)
            ]
        )
        > 0.95
    )
    assert result.compared < 0.5 * scores.size


@pytest.mark.parametrize("dimensions", [2, 6, 19])
def test_unrelaxed_search_is_exact_for_queries_on_split_boundaries(dimensions):
    vectors = np.random.default_rng(dimensions).normal(size=(1000, dimensions))
    result = TopKSearch(
        VantageTree.build(np.arange(1000), vectors, 4), np.arange(1000), vectors, 5, 1
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert (result.ids == np.argsort(-scores)[:, :5]).all()


def test_unrelaxed_search_is_exact_with_extreme_magnitudes():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 3)) * 10.0 ** rng.integers(-200, 200, (300, 1))
    queries = rng.normal(size=(9, 3))
    with np.errstate(over="ignore"):
        result = TopKSearch(
            VantageTree.build(np.arange(300), vectors, 4),
            np.full(9, -1),
            queries,
            150,
            1,
        )
    assert (result.ids == np.argsort(-queries @ vectors.T)[:, :150]).all()


def test_unrelaxed_search_is_exact_when_all_inner_products_are_negative():
    rng = np.random.default_rng(3)
    vectors = rng.random((2000, 3)) * rng.lognormal(size=(2000, 1))
    queries = -rng.random((50, 3))
    result = TopKSearch(
        VantageTree.build(np.arange(2000), vectors, 4), np.full(50, -1), queries, 5, 1
    )
    assert (result.ids == np.argsort(-queries @ vectors.T)[:, :5]).all()


@pytest.mark.parametrize("count", range(1, 12))
def test_tree_smaller_than_k_returns_all_other_vectors(count):
    vectors = np.random.default_rng(count).normal(size=(count, 3))
    result = TopKSearch(
        VantageTree.build(np.arange(count), vectors, 2),
        np.array([0]),
        vectors[:1],
        20,
        2,
    )
    assert sorted(result.ids[result.scores > -np.inf]) == list(range(1, count))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [-5.0, 0.0]),
        (3, [-1.0, 0.0]),
        (4, [1.0] * 5000),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    embeddings = with_conflicting_columns(
        table(
            spark,
            SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9.0, 9.0])],
        )
    )
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, -2.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -2.0),
    ]
    result = search(build_index(embeddings), embeddings, k=20)
    assert collect_sorted(result) == expected
    assert compute_recall(result.filter("rank = 1"), result) == 0.5


def test_empty_tables(spark):
    empty = table(spark, SCHEMA, [])
    non_empty = table(spark, SCHEMA, [(1, [1.0])])
    assert search(build_index(empty), non_empty, k=3).collect() == []
    assert search(build_index(non_empty), empty, k=3).collect() == []
