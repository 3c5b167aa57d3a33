"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the number of shards, so no lookup table is needed. Adding a shard
moves rows only to the new shard, and only as many as are needed to rebalance.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.runtime import materialize

# The multiplier of the published algorithm's linear congruential generator.
JUMP_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard for each unsigned 64-bit key. Each key takes about ``ln(num_shards)`` jumps."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * np.uint64(JUMP_MULTIPLIER) + np.uint64(1)
        next_shards = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((keys >> np.uint64(33)) + 1.0)
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_for_key(key_col: str, num_shards: int) -> Column:
    """Return the 0-based shard for a key column. Keys are hashed as strings, so 7 matches "7"; null is a valid key."""
    if not 1 <= num_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(F.xxhash64(F.col(key_col).cast("string")))


def assign_shards(df: DataFrame, num_shards: int, key_col: str = "doc_id") -> DataFrame:
    """Add or replace ``shard`` without a shuffle, preserving all rows and other columns. Equal keys share a shard."""
    return df.withColumn("shard", shard_for_key(key_col, num_shards))


def write_shards(
    df: DataFrame, output_dir: str, num_shards: int, key_col: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by shard. Large shards are written by multiple tasks."""
    assign_shards(df, num_shards, key_col).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def shard_manifest(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    ``size`` is the text's length in UTF-8 bytes plus one separator byte. Null texts are treated as empty, so their
    checksum is 0. ``slot`` is a contiguous, 0-based row number within the shard, ordered by id (nulls first), size
    and checksum. Duplicate rows get distinct slots. Other columns are ignored, and empty input produces empty output.
    """
    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    entries = docs.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    # Range partitioning reads its input twice, so materialize the sizes and checksums first.
    entries = assign_shards(materialize(entries, "entries"), num_shards)
    return _with_shard_row_numbers(
        entries, ["doc_id", "size", "text_crc32", "row_no"]
    ).drop("row_no")


def _with_shard_row_numbers(entries: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add ``slot``, a per-shard row number computed across multiple tasks.

    A row's slot is its position in its sorted run plus the number of rows in the shard's preceding runs.
    """
    sorted_runs = (
        entries.repartitionByRange("shard", *order_cols)
        .sortWithinPartitions("shard", *order_cols)
        .withColumns(
            {"run": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    sorted_runs = materialize(sorted_runs, "runs")
    # Runs are contiguous ranges of one global sort order, so there are fewer offsets than partitions plus shards.
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy("shard").orderBy("run")
    )
    offsets = sorted_runs.groupBy("shard", "run").agg(
        (cumulative_count - F.count("*") - F.min("place")).alias("offset")
    )
    slot = (F.col("place") + F.col("offset")).alias("slot")
    return sorted_runs.join(F.broadcast(offsets), ["shard", "run"]).select(
        *entries.columns, slot
    )
