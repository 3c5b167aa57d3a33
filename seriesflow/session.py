"""SparkSession configuration tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Time series and JSON bodies compress well, so even a small shuffle partition is expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let AQE coalesce cached plans. Otherwise even near-empty shuffle partitions each become a task and a file.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Listing one bucket's year partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # One load overflows the default codegen cache, so a stream would recompile classes for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("seriesflow").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
