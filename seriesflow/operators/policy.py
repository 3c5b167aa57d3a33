"""Policy analytics: performance against inflation and unemployment targets, and rate changes vs. unemployment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.domain import (
    INFLATION_TARGET,
    POLICY_RATE,
    UNEMPLOYMENT,
    UNEMPLOYMENT_TARGET,
)
from seriesflow.functions.aggregates import has_multiple_values
from seriesflow.functions.dates import decade, month_number
from seriesflow.operators.dashboard import HAS_COORDINATES
from seriesflow.operators.indicators import entity_date_window, pivot_series
from seriesflow.operators.selection import filter_by_series, get_top_n_per_key
from seriesflow.operators.timeseries import value_at_year_offset
from seriesflow.schemas import DIFFERENCE_TYPE

INFLATION_TARGET_MET = f"(cpi_yoy <= {INFLATION_TARGET})"
UNEMPLOYMENT_TARGET_MET = f"(unemployment <= {UNEMPLOYMENT_TARGET})"

BAND_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def build_target_scorecard(view: DataFrame) -> DataFrame:
    """Count the dates on which both targets, only one or neither were met, per entity and decade."""
    return (
        view.filter(HAS_COORDINATES)
        .groupBy("entity_id", decade("obs_date").alias("decade"))
        .agg(
            F.count("*").alias("row_count"),
            F.expr(
                f"count_if({INFLATION_TARGET_MET} AND {UNEMPLOYMENT_TARGET_MET}) AS both_met"
            ),
            F.expr(
                f"count_if({INFLATION_TARGET_MET} AND NOT {UNEMPLOYMENT_TARGET_MET}) AS only_inflation_met"
            ),
            F.expr(
                f"count_if(NOT {INFLATION_TARGET_MET} AND {UNEMPLOYMENT_TARGET_MET}) AS only_jobs_met"
            ),
            F.expr(
                f"count_if(NOT {INFLATION_TARGET_MET} AND NOT {UNEMPLOYMENT_TARGET_MET}) AS neither_met"
            ),
            F.max("cpi_yoy").alias("worst_inflation"),
            F.max("unemployment").alias("worst_unemployment"),
        )
    )


def find_stagflation_spells(view: DataFrame, min_rows: int = 12) -> DataFrame:
    """Find runs of at least ``min_rows`` dates that miss both targets, skipping dates where either measure is null."""
    entity_window = entity_date_window()
    return (
        view.filter(HAS_COORDINATES)
        .withColumn(
            "relief", F.expr(f"{INFLATION_TARGET_MET} OR {UNEMPLOYMENT_TARGET_MET}")
        )
        .withColumns(
            {
                "spell": F.count_if("relief").over(entity_window),
                "is_last": F.lead("obs_date").over(entity_window).isNull(),
            }
        )
        .filter("NOT relief")
        .groupBy("entity_id", "spell")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("last_date"),
            F.count("*").alias("row_count"),
            F.max("cpi_yoy").alias("peak_inflation"),
            F.max("unemployment").alias("peak_unemployment"),
            F.bool_or("is_last").alias("is_open"),
        )
        .filter(f"row_count >= {min_rows}")
        .drop("spell")
    )


def _pivot_rate_and_unemployment(facts: DataFrame) -> DataFrame:
    """Pivot the rate and unemployment series. With at most two rows per date, one shuffle by entity is safe."""
    return pivot_series(
        filter_by_series(facts, [POLICY_RATE, UNEMPLOYMENT]).repartition("entity_id")
    )


def find_rate_cycles(facts: DataFrame) -> DataFrame:
    """Find runs of rate changes in one direction, with the change in unemployment over the year after each run."""
    entity_window = entity_date_window()
    rate = F.col("fed_funds_rate")
    return (
        _pivot_rate_and_unemployment(facts)
        .withColumn(
            "aftermath",
            value_at_year_offset("unemployment", ["entity_id"], 1)
            - F.col("unemployment"),
        )
        .filter(rate.isNotNull())
        .withColumn("move", rate - F.lag(rate).over(entity_window))
        .filter("move != 0")
        .withColumn("direction", F.expr("if(move > 0, 'raise', 'cut')"))
        .withColumn(
            "turns", F.col("direction") != F.lag("direction").over(entity_window)
        )
        .withColumn("cycle", F.count_if("turns").over(entity_window))
        .groupBy("entity_id", "cycle", "direction")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("moves"),
            F.sum("move").cast(DIFFERENCE_TYPE).alias("rate_change"),
            F.max_by("aftermath", "obs_date").alias("unemployment_change"),
        )
        .select(
            "entity_id",
            "start_date",
            "end_date",
            "direction",
            "moves",
            "rate_change",
            "unemployment_change",
        )
    )


def compute_rate_lead_correlation(
    facts: DataFrame, leads: tuple[int, ...] = (0, 6, 12, 18, 24)
) -> DataFrame:
    """Correlate year-over-year changes in the rate with later ones in unemployment, per entity and lead in months."""
    month_window = Window.partitionBy("entity_id").orderBy("month")

    def value_at_month_offset(column: str, months: int) -> Column:
        return F.max(column).over(month_window.rangeBetween(months, months))

    def yoy_change(column: str) -> Column:
        return (F.col(column) - value_at_month_offset(column, -12)).cast("double")

    yoy_changes = (
        _pivot_rate_and_unemployment(facts.filter("day(obs_date) = 1"))
        .withColumn("month", month_number("obs_date"))
        .withColumns(
            {"rate": yoy_change("fed_funds_rate"), "jobs": yoy_change("unemployment")}
        )
    )
    paired_changes = (
        yoy_changes.select(
            "entity_id",
            "rate",
            *[value_at_month_offset("jobs", lead).alias(str(lead)) for lead in leads],
        )
        .unpivot(["entity_id", "rate"], None, "lead", "jobs")
        .dropna()
    )
    # In ANSI mode ``corr`` raises if either input is constant, so compute the correlation explicitly.
    correlation = F.try_divide(
        F.covar_pop("rate", "jobs"), F.stddev_pop("rate") * F.stddev_pop("jobs")
    )
    return paired_changes.groupBy(
        "entity_id", F.col("lead").cast("int").alias("lead_months")
    ).agg(
        F.count("*").alias("pair_count"),
        F.when(
            (F.count("*") >= 3)
            & has_multiple_values("rate")
            & has_multiple_values("jobs"),
            correlation,
        ).alias("correlation"),
    )


def rank_by_inflation(view: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` entities by inflation for each date, breaking ties by lowest entity id."""
    inflation_rates = view.select("obs_date", "entity_id", "cpi_yoy").filter(
        "cpi_yoy IS NOT NULL"
    )
    top_entities = get_top_n_per_key(
        inflation_rates,
        ["obs_date"],
        [F.desc("cpi_yoy"), "entity_id"],
        count,
        "inflation_rank",
    )
    entity_counts = inflation_rates.groupBy("obs_date").agg(
        F.count("*").alias("entities_ranked")
    )
    return top_entities.join(entity_counts, "obs_date").select(
        "obs_date", "inflation_rank", "entity_id", "cpi_yoy", "entities_ranked"
    )


def estimate_inflation_bands(view: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate inflation quantiles across entities for each date, with a rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx("cpi_yoy", list(BAND_QUANTILES.values()), accuracy)
    return (
        view.filter("cpi_yoy IS NOT NULL")
        .groupBy("obs_date")
        .agg(
            F.count("*").alias("entity_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(BAND_QUANTILES)],
        )
    )
