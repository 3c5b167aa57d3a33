"""Read input tables from ``<folder>/<name>.parquet`` using explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seriesflow import schemas

SCHEMAS = {
    "observations": schemas.OBSERVATIONS,
    "dim_series": schemas.DIM_SERIES,
    "series_catalog": schemas.SERIES_CATALOG,
    "quality_rules": schemas.QUALITY_RULES,
    "api_responses": schemas.API_RESPONSES,
    "staged_observations": schemas.STAGED_OBSERVATIONS,
    "observation_releases": schemas.OBSERVATION_RELEASES,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "dashboard_requests": schemas.DASHBOARD_REQUESTS,
}

# Split a large backlog into several micro-batches so that a restart does not reprocess all of it.
STREAM_OPTIONS = {"maxBytesPerTrigger": str(2**40)}


@dataclass(frozen=True)
class Inputs:
    """Input tables by name: ``Inputs(spark, folder)["observations"]``. Each may be a file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly added files."""
        # A file stream source must be a directory or a glob. Using a glob also supports single-file tables.
        glob_pattern = self.path(f"{{{name}}}")
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**STREAM_OPTIONS)
            .parquet(glob_pattern)
        )
