"""Nearest-neighbour search by inner product, with one vantage-point tree per shard.

Vectors are ``(vec_id, embedding)`` rows. Rows are dropped if the id is null or the embedding is null, all zeros or
contains a null or non-finite component. Duplicate ids are deduplicated by keeping the maximum embedding. Vectors
are compared only with vectors of the same dimension. Other columns are ignored.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.vantage_tree import TopKSearch, VantageTree
from seriesflow.runtime import materialize

INDEX_SCHEMA = "shard long, dimensions int, tree binary"
CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _hash_partition_vectors(
    vectors: DataFrame, partition_col: str, target_size: int
) -> tuple[DataFrame, int]:
    """Assign valid, deduplicated vectors to hash partitions of about ``target_size`` vector components each.

    Returns the vectors with ``partition_col`` added, and the number of partitions.
    """
    num_partitions = max(
        math.ceil(
            (vectors.agg(F.sum(F.array_size("embedding"))).first()[0] or 0)
            / target_size
        ),
        1,
    )
    deduplicated = (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    return (
        deduplicated.withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
        ),
        num_partitions,
    )


def _iter_embedding_matrices(
    table: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and a float64 matrix for each distinct embedding length."""
    lengths = pc.list_value_length(table["embedding"])
    for length in lengths.unique():
        group = table.filter(pc.equal(lengths, length))
        values = pc.list_flatten(group["embedding"]).to_numpy().astype(np.float64)
        yield group["vec_id"].to_numpy(), values.reshape(len(group), -1)


def build_index(
    vectors: DataFrame, shard_numbers: int = 2**20, leaf_size: int = 128
) -> DataFrame:
    """Build and materialize a reusable index of vantage-point trees over all valid vectors.

    Vectors are hashed by id into shards of about ``shard_numbers`` components, so identical vectors spread evenly.
    """
    if leaf_size < 2 or shard_numbers < 1:
        raise ValueError(
            "A leaf holds at least two vectors, and a shard at least one number"
        )

    def build_trees(table: pa.Table) -> pa.Table:
        trees = [
            VantageTree.build(ids, matrix, leaf_size)
            for ids, matrix in _iter_embedding_matrices(table)
        ]
        dimensions = pa.array([tree.vectors.shape[1] for tree in trees], pa.int32())
        serialized_trees = [tree.to_bytes() for tree in trees]
        return pa.table(
            {
                "shard": table["shard"][: len(trees)],
                "dimensions": dimensions,
                "tree": serialized_trees,
            }
        )

    sharded_vectors, _ = _hash_partition_vectors(vectors, "shard", shard_numbers)
    return materialize(
        sharded_vectors.groupBy("shard").applyInArrow(build_trees, INDEX_SCHEMA),
        "trees",
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relax: float = 2.0,
    block_numbers: int = 2**19,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact inner product).
    A query's own id is excluded, and ties are broken by the smaller id. If there are fewer than ``k`` candidates,
    all are returned; a query with no candidates produces no rows.

    The search is exact when ``relax`` is 1. Larger values prune more and may miss a neighbour that would fall outside
    the top ``k`` if its direction were ``relax`` times as far from the query's. Use ``compute_recall`` to measure the
    loss. Each task searches one tree for one query block of about ``block_numbers`` components. Nothing is broadcast.
    """
    if k < 1 or not relax >= 1:
        raise ValueError("k and relax must be at least 1")

    def search_shard(trees: pa.Table, query_block: pa.Table) -> pa.Table:
        trees_by_dim = dict(zip(trees["dimensions"].to_pylist(), trees["tree"]))
        results = [
            pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        ]
        for ids, matrix in _iter_embedding_matrices(query_block):
            if matrix.shape[1] in trees_by_dim:
                top_k = TopKSearch(
                    VantageTree.from_bytes(trees_by_dim[matrix.shape[1]].as_py()),
                    ids,
                    matrix,
                    k,
                    relax,
                )
                is_hit = top_k.scores > -np.inf
                results.append(
                    pa.table(
                        [
                            ids[is_hit.nonzero()[0]],
                            top_k.ids[is_hit],
                            top_k.scores[is_hit],
                        ],
                        results[0].schema,
                    )
                )
        return pa.concat_tables(results)

    query_blocks, num_blocks = _hash_partition_vectors(queries, "block", block_numbers)
    max_shard = index.agg(F.max("shard")).first()[0] or 0
    grouped_trees = index.withColumn(
        "block", F.explode(F.expr(f"sequence(0L, {num_blocks - 1})"))
    ).groupBy("shard", "block")
    grouped_queries = query_blocks.withColumn(
        "shard", F.explode(F.expr(f"sequence(0L, {max_shard})"))
    ).groupBy("shard", "block")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        grouped_trees.cogroup(grouped_queries)
        .applyInArrow(search_shard, CANDIDATE_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth ``(query_id, vec_id)`` pairs retrieved, or 1 if the ground truth is empty."""
    retrieved = results.select("query_id", "vec_id", F.lit(1.0).alias("was_found"))
    pairs = ground_truth.select("query_id", "vec_id").join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return pairs.selectExpr("coalesce(avg(coalesce(was_found, 0)), 1)").first()[0]
