"""Publish a Parquet folder, a permanent view and a CSV folder at stable locations for downstream consumers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.jobs.snapshots import export_snapshot
from seriesflow.schemas import SNAPSHOT, WIDE_KEY
from seriesflow.sources.store import FactChange, Store


def publish_store(store: Store, view_name: str) -> None:
    """Create all three outputs, even if the store is empty, so consumers only need to be configured once."""
    store.create_if_absent()
    store.publish_view(view_name)
    export_snapshot(store)


def load_and_export(
    store: Store, batch_df: DataFrame, run_at: datetime | None = None
) -> FactChange:
    """Upsert the rows that the store accepts and overwrite the snapshot. The view updates automatically."""
    change = store.upsert(batch_df, run_at)
    export_snapshot(store)
    return change


def read_published(
    spark: SparkSession, facts_path: str, view_name: str, snapshot_path: str
) -> DataFrame:
    """Read the three outputs directly by path or name and combine them into one row per entity and date.

    An output's columns are null for dates it lacks. The view is already partitioned by entity, so the other two are
    repartitioned to match. Each has one row per entity and date, so the number of dates bounds the rows per entity.
    """
    fact_counts_df = (
        spark.read.parquet(facts_path)
        .groupBy(*WIDE_KEY)
        .agg(F.count("*").alias("fact_rows"))
    )
    view_df = spark.table(view_name).select(
        *WIDE_KEY, "fed_funds_rate", "unemployment", "cpi_yoy"
    )
    snapshot_df = spark.read.csv(snapshot_path, SNAPSHOT, header=True).select(
        *WIDE_KEY, "cpi_index", "is_recession"
    )
    union_df = (
        fact_counts_df.repartition("entity_id")
        .unionByName(view_df, allowMissingColumns=True)
        .unionByName(snapshot_df.repartition("entity_id"), allowMissingColumns=True)
    )
    return union_df.groupBy(*WIDE_KEY).agg(
        *[F.max(name).alias(name) for name in union_df.drop(*WIDE_KEY).columns]
    )
