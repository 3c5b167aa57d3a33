"""Joins and window operations that stay parallel under data skew.

Most operators do not need these helpers: they first aggregate to one row per date, which bounds their group
sizes. Logs have no such bound, and a single batch, observation or entity can account for a third of the rows.
Adaptive query execution splits a skewed join between two scans, but not a window or a join to an aggregate on
the same key, so those cases are handled here. One job counts the rows per key, and only hot groups incur
further overhead. No rows are dropped.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from seriesflow.runtime import materialize, create_small_dataframe
from seriesflow.schemas import build_schema

# Row count above which a group is considered hot.
HOT_GROUP_SETTING = "spark.seriesflow.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 20_000

# Cap on the (key hash, split count) pairs that are collected to the driver and broadcast. Any group beyond the
# cap is processed unsplit and holds less than 1 / MAX_HOT_GROUPS of the rows.
MAX_HOT_GROUPS = 10_000

# Splits are hashed to shuffle partitions. A few per partition are needed to balance them; more add no benefit.
SPLITS_PER_PARTITION = 4

MAX_BROADCAST_BYTES = 64 * 2**20

HOT_GROUPS_SCHEMA = build_schema(key_hash=LongType(), pieces=LongType())
SEGMENT = "segment"
IS_SPLIT = f"{SEGMENT} >= 0"


def _get_max_splits(df: DataFrame) -> int:
    return SPLITS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _find_hot_groups(
    df: DataFrame, keys: list[str], weight_expr: str = "1"
) -> dict[int, int]:
    """Map the hash of each hot key to its split count. Each input row counts as ``weight_expr`` rows."""
    threshold = int(
        df.sparkSession.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )
    group_sizes = (
        df.groupBy(F.xxhash64(*keys))
        .agg(F.expr(f"sum({weight_expr}) AS size"))
        .filter(f"size > {threshold}")
    )
    largest_groups = group_sizes.orderBy(F.desc("size")).take(MAX_HOT_GROUPS)
    max_splits = _get_max_splits(df)
    return {
        key_hash: min(math.ceil(size / threshold), max_splits)
        for key_hash, size in largest_groups
    }


def _with_split_count(
    df: DataFrame, keys: list[str], hot_groups: dict[int, int]
) -> DataFrame:
    """Add the split count as ``pieces``, which is null for rows that are not in a hot group."""
    split_counts = F.broadcast(
        create_small_dataframe(df.sparkSession, hot_groups.items(), HOT_GROUPS_SCHEMA)
    )
    return df.join(split_counts, F.xxhash64(*keys) == F.col("key_hash"), "left").drop(
        "key_hash"
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    *salt_columns: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join against a ``lookup`` that has few rows per key.

    Rows with a hot key are salted by a hash of ``salt_columns``, and only the lookup rows for hot keys are
    replicated. Pass ``sizes`` with a precomputed ``row_count`` per key to avoid scanning ``df`` for counts.
    """
    hot_groups = (
        _find_hot_groups(df, on)
        if sizes is None
        else _find_hot_groups(sizes, on, "row_count")
    )
    if not hot_groups:
        return df.join(lookup, on, how)
    salt_count = F.coalesce("pieces", F.lit(1))
    salted = _with_split_count(df, on, hot_groups).withColumn(
        "salt", F.pmod(F.xxhash64(*salt_columns), salt_count)
    )
    replicated_lookup = _with_split_count(lookup, on, hot_groups).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted.drop("pieces")
        .join(replicated_lookup.drop("pieces"), [*on, "salt"], how)
        .drop("salt")
    )


def join_by_series(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join to a lookup table with one row per series, such as the dimension or rules table.

    A few series account for most rows, and the lookup grows with the data, so its size is estimated first.
    A small lookup is broadcast, and a larger one uses a salted join. Its non-key columns must be fixed-width.
    """
    estimated_bytes = lookup.selectExpr(
        f"coalesce(sum(octet_length(series_id) + {16 * len(lookup.columns)}), 0)"
    ).first()[0]
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), "series_id", "left")
    return salted_join(df, lookup, ["series_id"], "left", *df.columns)


def split_into_segments(
    df: DataFrame, keys: list[str], order_by: str, sized_by: DataFrame | None = None
) -> DataFrame:
    """Range-partition hot groups on ``order_by`` into segments of roughly equal size.

    Adds ``segment``, which increases with ``order_by`` within a group. Other groups stay unsplit in segment -1.
    Pass ``sized_by`` to compute group sizes from a DataFrame that is cheaper to scan than ``df``.
    """
    unsplit = df.withColumn(SEGMENT, F.lit(-1))
    hot_groups = _find_hot_groups(df if sized_by is None else sized_by, keys)
    if not hot_groups:
        return unsplit
    is_hot = F.xxhash64(*keys).isin(list(hot_groups))
    segments = (
        df.filter(is_hot)
        .repartitionByRange(
            min(sum(hot_groups.values()), _get_max_splits(df)), *keys, order_by
        )
        .withColumn(SEGMENT, F.spark_partition_id())
    )
    # Spark resamples the range boundaries on each evaluation, so materialize the segments to keep them stable.
    return materialize(segments, "segments").unionByName(unsplit.filter(~is_hot))


def segment_window(keys: list[str], order_by: str) -> WindowSpec:
    """Return an ordered window over the rows of a single segment."""
    return Window.partitionBy(*keys, SEGMENT).orderBy(order_by)


def preceding_segments_window(keys: list[str]) -> WindowSpec:
    """Return a window over a group's preceding segments, for use with ``with_cross_segment_aggregates``."""
    return (
        Window.partitionBy(*keys)
        .orderBy(SEGMENT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def following_segments_window(keys: list[str]) -> WindowSpec:
    """Return a window over a group's following segments, for use with ``with_cross_segment_aggregates``."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.desc(SEGMENT))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_cross_segment_aggregates(
    df: DataFrame, keys: list[str], **agg_exprs: Column
) -> DataFrame:
    """Add columns that aggregate over the other segments in each row's group.

    Each expression is a window function over per-segment aggregates, such as
    ``sum(count("*")).over(preceding_segments_window(keys))``. The new columns are null for unsplit groups.
    """
    segment_aggregates = (
        df.filter(IS_SPLIT)
        .groupBy(*keys, SEGMENT)
        .agg(*[expression.alias(name) for name, expression in agg_exprs.items()])
    )
    return df.join(segment_aggregates, [*keys, SEGMENT], "left")
