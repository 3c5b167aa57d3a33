"""Cluster all entities' monthly policy rate, inflation and unemployment into four regimes with k-means.

Clusters are initialised from the four quadrants defined by the two policy targets, and each iteration lowers the
within-cluster sum of squares. Results are therefore reproducible and never fit worse than the quadrants. MLlib's
k-means does not accept initial centroids. Each iteration here is one aggregation that returns four centroids.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from seriesflow.domain import INFLATION_TARGET, MEASURES, UNEMPLOYMENT_TARGET
from seriesflow.functions.aggregates import has_multiple_values
from seriesflow.operators.selection import drop_incomplete_rows
from seriesflow.runtime import cached, materialize
from seriesflow.schemas import WIDE_KEY

REGIME_COUNT = 4

# K-means has converged when another iteration would reassign at most this fraction of rows.
SETTLED_SHARE = 0.02
MAX_STEPS = 100

Centroid = list[float]


def assign_regimes(view: DataFrame) -> DataFrame:
    """Return the rows that have all three measures with their ``regime``, numbered from 0 by ascending mean inflation.

    Distances are scaled by each measure's standard deviation, and constant measures are ignored.
    """
    complete_df = materialize(
        drop_incomplete_rows(view, MEASURES).select(*WIDE_KEY, *MEASURES), "regimes"
    )
    with cached(
        complete_df.select(*[F.col(name).cast("double") for name in MEASURES])
    ) as points:
        variances = [
            F.when(has_multiple_values(name), F.var_pop(name)) for name in MEASURES
        ]
        weights = [
            1 / variance if variance else 0.0
            for variance in points.agg(*variances).first()
        ]
        centroids = _fit_centroids(points, weights)
    return complete_df.withColumn(
        "regime",
        _nearest_centroid(centroids, weights)["regime"] if centroids else F.lit(0),
    )


def _nearest_centroid(centroids: dict[int, Centroid], weights: list[float]) -> Column:
    """Return a struct with the nearest centroid's ``regime`` and squared ``distance``, breaking ties by dict order."""

    def squared_distance(centroid: Centroid) -> str:
        deltas = [
            f"(double({name}) - {coordinate!r}D)"
            for name, coordinate in zip(MEASURES, centroid)
        ]
        return " + ".join(
            f"{weight!r}D * {delta} * {delta}" for weight, delta in zip(weights, deltas)
        )

    candidates = [
        f"struct({squared_distance(centroid)} AS distance, {index} AS place, {regime} AS regime)"
        for index, (regime, centroid) in enumerate(centroids.items())
    ]
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _compute_cluster_stats(
    points: DataFrame, regime: Column, previous_regime: Column
) -> list[Row]:
    """Collect each cluster's ``mean``, ``size`` and number of newly assigned rows (``moved``)."""
    # Use the exact value for constant columns, or rounding error in avg() would make them differ from their centroid.
    means = [
        F.when(has_multiple_values(name), F.avg(name)).otherwise(F.min(name))
        for name in MEASURES
    ]
    cluster_stats = points.groupBy(regime.alias("regime")).agg(
        F.array(*means).alias("mean"),
        F.count("*").alias("size"),
        F.count_if(regime != previous_regime).alias("moved"),
    )
    return sorted(cluster_stats.collect())


def _fit_centroids(points: DataFrame, weights: list[float]) -> dict[int, Centroid]:
    """Run k-means to convergence and return the centroids keyed by final regime number."""
    regime = F.expr(
        f"2 * int(cpi_yoy > {INFLATION_TARGET}) + int(unemployment > {UNEMPLOYMENT_TARGET})"
    )
    clusters, centroids = _compute_cluster_stats(points, regime, regime), {}
    if not clusters:
        return {}
    for _ in range(MAX_STEPS):
        next_centroids = _reseed_empty_clusters(
            points, {cluster.regime: cluster.mean for cluster in clusters}, weights
        )
        next_regime = _nearest_centroid(next_centroids, weights)["regime"]
        next_clusters = _compute_cluster_stats(points, next_regime, regime)
        reassigned_ratio = sum(cluster.moved for cluster in next_clusters) / sum(
            cluster.size for cluster in clusters
        )
        if (
            centroids
            and len(clusters) == len(next_centroids)
            and reassigned_ratio <= SETTLED_SHARE
        ):
            break
        centroids, regime, clusters = next_centroids, next_regime, next_clusters
    else:
        raise RuntimeError(f"The regimes did not settle in {MAX_STEPS} steps")
    clusters_by_inflation = sorted(
        clusters, key=lambda cluster: cluster.mean[MEASURES.index("cpi_yoy")]
    )
    return {
        clusters_by_inflation.index(cluster): centroids[cluster.regime]
        for cluster in clusters
    }


def _reseed_empty_clusters(
    points: DataFrame, centroids: dict[int, Centroid], weights: list[float]
) -> dict[int, Centroid]:
    """Reseed each empty cluster with the point farthest from its nearest centroid, unless that distance is zero."""
    for regime in sorted(set(range(REGIME_COUNT)) - set(centroids)):
        distance = _nearest_centroid(centroids, weights)["distance"]
        max_distance, *point = points.agg(F.max(F.struct(distance, *MEASURES))).first()[
            0
        ]
        if max_distance == 0:
            break
        centroids = {**centroids, regime: point}
    return dict(sorted(centroids.items()))
