"""Queries that validate staged batches before they are loaded."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.jobs.staged import gate_batches
from seriesflow.operators import quality
from seriesflow.plans.context import create_empty_store
from seriesflow.sources.inputs import Inputs


def validate_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five quality check results and an overall pass/fail status for each staged or cataloged batch."""
    inputs = Inputs(spark, data_dir)
    return quality.run_full_checks(
        inputs["staged_observations"], inputs["series_catalog"], inputs["quality_rules"]
    )


def validate_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each staged or cataloged batch is non-empty, with a low null rate and no duplicate dates."""
    inputs = Inputs(spark, data_dir)
    return quality.run_basic_checks(
        inputs["staged_observations"], inputs["series_catalog"]
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows from batches that pass basic validation and quarantine the rest."""
    return gate_batches(
        create_empty_store(spark),
        Inputs(spark, data_dir)["staged_observations"],
        policy="skip",
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with a duplicate entity/series/date key and flag conflicts with the first occurrence."""
    return quality.find_duplicate_rows(Inputs(spark, data_dir)["staged_observations"])


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values per staged batch and include the first three as samples."""
    inputs = Inputs(spark, data_dir)
    return quality.find_range_violations(
        inputs["staged_observations"], inputs["quality_rules"]
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows that violate the fact table's constraints, with the reason for each violation."""
    inputs = Inputs(spark, data_dir)
    return quality.find_constraint_violations(
        inputs["staged_observations"], inputs["dim_series"]
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows received, cleaned and upserted by a staged load, per series and in total."""
    inputs = Inputs(spark, data_dir)
    return quality.load_summary(
        inputs["staged_observations"], inputs["series_catalog"], inputs["dim_series"]
    )
