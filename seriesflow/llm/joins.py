"""Size-based broadcast joins that avoid shuffling document text when the other side is small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_THRESHOLD_KEY = "spark.seriesflow.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

ROW_OVERHEAD_BYTES = 16


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the threshold; otherwise the join shuffles, with the same result.

    Estimating the size takes an extra scan, so ``df`` should be materialized. Its serialized JSON size is used
    as a proxy for its size in memory.
    """
    threshold_bytes = int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    estimated_bytes = df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES)
    ).first()[0]
    return F.broadcast(df) if (estimated_bytes or 0) <= threshold_bytes else df
