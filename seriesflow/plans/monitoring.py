"""Queries that audit the fact table."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.jobs.audits import audit_histories
from seriesflow.operators import catalog, monitoring
from seriesflow.plans.context import read_facts, create_store_from_facts
from seriesflow.sources.inputs import Inputs


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive months with no value within monthly series."""
    inputs = Inputs(spark, data_dir)
    return monitoring.find_calendar_gaps(inputs["observations"], inputs["dim_series"])


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each cataloged entity/series pair's lag behind the latest stored date to detect silent load failures."""
    inputs = Inputs(spark, data_dir)
    return monitoring.series_freshness(inputs["series_catalog"], inputs["observations"])


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage, null count and value range of each series as a basis for quality rules."""
    inputs = Inputs(spark, data_dir)
    return monitoring.series_profile(inputs["dim_series"], inputs["observations"])


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalog, dimension and fact tables to find unregistered, retired, outdated or orphaned series."""
    inputs = Inputs(spark, data_dir)
    return catalog.detect_catalog_drift(
        inputs["series_catalog"], inputs["dim_series"], inputs["observations"]
    )


def stored_history_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocking quality checks that stored histories fail. Low row counts are reported separately."""
    inputs = Inputs(spark, data_dir)
    return audit_histories(
        create_store_from_facts(inputs),
        inputs["series_catalog"],
        inputs["quality_rules"],
    )


def spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes far above an entity/series pair's median absolute change, which fixed range checks miss."""
    return monitoring.find_spike_outliers(read_facts(spark, data_dir))


def yoy_lag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates where missing or extra rows make the view's 12-row lag misstate year-over-year inflation."""
    return monitoring.audit_inflation_lag(read_facts(spark, data_dir))


def view_snapshot_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per entity, the inflation mismatches between the view and the snapshot caused by rounding ties."""
    return monitoring.reconcile_inflation(read_facts(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' quantiles across all entities to help set its valid range."""
    return monitoring.estimate_value_quantiles(read_facts(spark, data_dir))


def approx_yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly distinct counts of entities, series and entity/series pairs with non-null values."""
    return monitoring.estimate_yearly_coverage(read_facts(spark, data_dir))
