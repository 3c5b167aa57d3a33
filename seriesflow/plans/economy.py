"""Economic analysis queries: policy targets, recessions, rate cycles and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.jobs.backtests import backtest_inflation, backtest_recessions
from seriesflow.models import least_squares, regimes, robust_line, shocks, trend
from seriesflow.operators import policy, recessions
from seriesflow.plans.context import (
    read_facts,
    create_store_from_facts,
    load_indicator_view,
)
from seriesflow.sources.inputs import Inputs


def target_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each entity and decade against the inflation and unemployment targets."""
    return policy.build_target_scorecard(load_indicator_view(spark, data_dir))


def stagflation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained periods in which an entity's inflation and unemployment both exceeded their targets."""
    return policy.find_stagflation_spells(load_indicator_view(spark, data_dir))


def recession_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unemployment increase and policy rate cut during each completed recession."""
    return recessions.compute_recession_impact(load_indicator_view(spark, data_dir))


def recession_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the economies in recession and those entering one in each month."""
    return recessions.compute_recession_breadth(read_facts(spark, data_dir))


def rate_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles of consecutive rate hikes or cuts, with the unemployment change over the following year."""
    return policy.find_rate_cycles(read_facts(spark, data_dir))


def rate_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate rate changes with unemployment changes at leads of up to two years."""
    return policy.compute_rate_lead_correlation(read_facts(spark, data_dir))


def inflation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten economies with the highest inflation on each date."""
    return policy.rank_by_inflation(load_indicator_view(spark, data_dir))


def approx_inflation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of inflation across economies on each date."""
    return policy.estimate_inflation_bands(load_indicator_view(spark, data_dir))


def unemployment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's unemployment with its long-run trend, an entity-specific proxy for full employment."""
    return trend.unemployment_trend(read_facts(spark, data_dir))


def tradeoff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of inflation on unemployment per entity and decade."""
    return least_squares.fit_tradeoff_lines(load_indicator_view(spark, data_dir))


def tradeoff_robust_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust regression of inflation on unemployment per decade, pooling all economies."""
    return robust_line.robust_tradeoff_lines(load_indicator_view(spark, data_dir))


def policy_rule_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each entity's policy rate on its deviations from the inflation and unemployment targets."""
    return least_squares.fit_policy_rules(load_indicator_view(spark, data_dir))


def regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the monthly observations of all economies into four regimes."""
    return regimes.assign_regimes(load_indicator_view(spark, data_dir))


def rate_shock_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each economy's three-year impulse response of inflation and unemployment to a surprise rate hike."""
    return shocks.estimate_rate_shock_responses(read_facts(spark, data_dir))


def recession_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the recession probability for each date from 2020 onward, using a model trained on earlier years."""
    return backtest_recessions(
        create_store_from_facts(Inputs(spark, data_dir))
    ).predictions


def inflation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast inflation three months ahead from 2020 onward, using a model trained on earlier years."""
    return backtest_inflation(
        create_store_from_facts(Inputs(spark, data_dir))
    ).predictions
