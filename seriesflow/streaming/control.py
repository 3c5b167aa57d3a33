"""Shared helper for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seriesflow.sources.store import Store


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    store: Store,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Process a micro-batch every ``interval`` (e.g. ``'1 minute'``), or, if unset, process available data and stop.

    On restart, Spark replays the last micro-batch unless it was committed, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
