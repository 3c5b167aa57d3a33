"""Shared job utilities: scratch paths, timestamps, caching, partition sizing and concurrent actions."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Approximate maximum number of rows that one task sorts or groups in memory.
ROWS_PER_TASK_SETTING = "spark.seriesflow.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Below this row count, a separate task is not worth the overhead, even on an idle core.
MIN_ROWS_PER_TASK = 50_000


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="seriesflow-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory (``spark.checkpoint.dir``).

    If none is set, local mode falls back to a temporary directory and other modes raise ``ValueError``.
    The session is not modified.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return f"{(checkpoint_dir or _get_local_temp_dir()).rstrip('/')}/seriesflow/{label}-{uuid.uuid4().hex}"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is preserved, so executor loss only causes recomputation."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch path and read them back to truncate lineage and tolerate executor loss."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def compute_partition_count(rows: DataFrame) -> int:
    """Compute a partition count that keeps rows per task bounded as the data grows. Triggers a count job.

    Spark sizes partitions by compressed bytes, but time series data is many times larger in memory.
    """
    spark, row_count = rows.sparkSession, rows.count()
    min_partitions = math.ceil(
        row_count
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    return max(
        1,
        min_partitions,
        min(spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK),
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of settings or parameters. Uses Arrow so that reads do not start Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that a small write does not leave the cluster idle.

    Returns results in input order. If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
