"""Export CSV snapshots and read single-economy snapshot files from other deployments."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from seriesflow.schemas import SNAPSHOT, WIDE_KEY
from seriesflow.sources.datasets import Dataset, WriteResult


class SnapshotExport(Dataset):
    """CSV export of the wide snapshot, with a header row, ISO dates and empty fields for nulls.

    Exports are published to a fixed path only once complete, so the dashboard's fallback is always readable.
    Every file's header is validated on read because Spark applies CSV schemas by position.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "csv", header="true", enforceSchema="false", mode="FAILFAST"
        )

    def replace(self, df: DataFrame) -> WriteResult:
        """Overwrite the snapshot, writing each entity's rows to the same file in date order."""
        sorted_df = (
            df.select(*SNAPSHOT.names)
            .repartition("entity_id")
            .sortWithinPartitions(*WIDE_KEY)
        )
        return super().replace(sorted_df)

    def _reader(self) -> DataFrameReader:
        return super()._reader().schema(SNAPSHOT)


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``<entity id>.csv`` file in ``folder`` as one row in the ``snapshot_files`` schema."""
    return (
        spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
        .select(
            F.regexp_extract("_metadata.file_name", r"^(\d+)\.csv$", 1)
            .try_cast("long")
            .alias("entity_id"),
            F.convert_timezone(
                None, F.lit("UTC"), "_metadata.file_modification_time"
            ).alias("exported_at"),
            F.col("value").alias("content"),
        )
        .filter(
            F.assert_true(
                F.isnotnull("entity_id"),
                "A snapshot file must be named <entity id>.csv",
            ).isNull()
        )
    )
