"""Narrowing a large table to the rows that a small set of changes can touch, before anything is shuffled."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most keys, of 16 bytes each, that are broadcast.
MAX_BROADCAST_KEYS = 2_000_000

RowFilter = Callable[[DataFrame], DataFrame]


def build_pruning_filter(
    changes: DataFrame, keys: list[str], by_date: bool = False
) -> RowFilter:
    """A filter that keeps at least the stored rows which share ``keys`` with the changes.

    ``by_date`` also drops the rows outside each key's range of changed dates. One job counts the keys first.
    If they are too many to broadcast, the changes are themselves large and only their overall date range is
    applied.
    """
    key_hash = F.xxhash64(*keys)
    day = F.col("obs_date") if by_date else F.lit(None).cast("date")
    spans = changes.groupBy(key_hash.alias("touched")).agg(
        F.min(day).alias("first"), F.max(day).alias("last")
    )
    key_count, first, last = spans.agg(
        F.count("*"), F.min("first"), F.max("last")
    ).first()

    def restrict(stored: DataFrame) -> DataFrame:
        matches = key_hash == F.col("touched")
        if by_date:
            stored = stored.filter(F.col("obs_date").between(first, last))
            matches &= F.expr("obs_date BETWEEN first AND last")
        if key_count > MAX_BROADCAST_KEYS:
            return stored
        return stored.join(F.broadcast(spans), matches, "left_semi")

    return restrict
