"""Data quality audits of the stored facts: gaps, staleness, outliers, coverage and inflation reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.functions.aggregates import (
    date_if_not_null,
    month_bitmask,
    overflow_safe_sum,
)
from seriesflow.functions.dates import (
    MONTHS_PER_BLOCK,
    month_block,
    month_number,
    month_start,
)
from seriesflow.functions.numbers import (
    exact_mean,
    float_percent_change,
    from_unscaled,
    percent_change,
    to_unscaled,
)
from seriesflow.operators.indicators import (
    pivot_series,
    lag_twelve_rows,
    with_inflation,
)
from seriesflow.operators.skew import join_by_series
from seriesflow.operators.timeseries import value_at_year_offset, entity_series_window
from seriesflow.runtime import materialize
from seriesflow.schemas import DIFFERENCE_TYPE, FACT_KEY, ENTITY_SERIES_KEY, WIDE_KEY

VALUE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Distinct counts use HyperLogLog sketches with 2**14 buckets, giving a standard error below 1%.
SKETCH_BUCKET_BITS = 14

# A KLL sketch is exact up to this many values. Beyond that, rank error is below 0.03% with 99% confidence.
QUANTILE_SKETCH_SIZE = 10_000

SKETCH_MERGE_GROUPS = 512


def find_calendar_gaps(facts: DataFrame, series_dim: DataFrame) -> DataFrame:
    """Find runs of missing or null months between two populated months in monthly series.

    Each pair's populated months are packed into bitmasks before the shuffle. After unpacking, only the
    first and last month of each populated run are kept.
    """
    run_boundaries = (
        facts.filter("value IS NOT NULL")
        .groupBy(*ENTITY_SERIES_KEY, month_block("obs_date").alias("first_month"))
        .agg(month_bitmask().alias("mask"))
        .withColumn("bit", F.expr(f"explode(sequence(0, {MONTHS_PER_BLOCK - 1}))"))
        .selectExpr(
            *ENTITY_SERIES_KEY,
            "first_month + bit AS month",
            "getbit(mask & ~shiftleft(mask, 1), bit) = 1 AS opens",
            "getbit(mask & ~shiftright(mask, 1), bit) = 1 AS closes",
        )
        .filter("opens OR closes")
    )
    gaps = (
        run_boundaries.withColumn(
            "previous",
            F.lag("month").over(
                Window.partitionBy(*ENTITY_SERIES_KEY).orderBy("month")
            ),
        )
        .filter("opens AND month > previous + 1")
        .select(
            *ENTITY_SERIES_KEY,
            month_start(F.col("previous") + 1).alias("gap_start"),
            month_start(F.col("month") - 1).alias("gap_end"),
            F.expr("month - previous - 1 AS months"),
        )
    )
    null_value_dates = (
        facts.filter("value IS NULL")
        .groupBy(*ENTITY_SERIES_KEY)
        .agg(_collect_null_value_dates())
    )
    monthly_series = series_dim.filter("lower(trim(frequency)) = 'monthly'").selectExpr(
        "series_id", "true AS is_monthly"
    )
    return (
        join_by_series(
            gaps.join(null_value_dates, ENTITY_SERIES_KEY, "left"), monthly_series
        )
        .filter("is_monthly")
        .select(
            *gaps.columns,
            _count_null_value_dates(
                "day BETWEEN gap_start AND last_day(gap_end)"
            ).alias("null_rows"),
        )
    )


def _collect_null_value_dates() -> Column:
    """Collect a pair's dates with null values. The list size is bounded by the number of calendar dates."""
    return F.collect_list(F.when(F.isnull("value"), F.col("obs_date"))).alias(
        "blank_dates"
    )


def _count_null_value_dates(condition: str) -> Column:
    return F.expr(f"coalesce(array_size(filter(blank_dates, day -> {condition})), 0L)")


def series_freshness(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute how many months each catalog pair's last non-null value lags the latest date in the fact table."""
    pair_stats = facts.groupBy(*ENTITY_SERIES_KEY).agg(
        F.max("obs_date").alias("last_date"),
        F.max(date_if_not_null("value")).alias("last_value_date"),
        F.max("updated_at").alias("last_updated_at"),
        _collect_null_value_dates(),
    )
    pair_stats = materialize(pair_stats, "ends")
    global_max_date = pair_stats.select(F.max("last_date")).scalar()
    return (
        catalog.select(*ENTITY_SERIES_KEY)
        .distinct()
        .join(pair_stats, ENTITY_SERIES_KEY, "left")
        .select(
            *pair_stats.drop("blank_dates").columns,
            (month_number(global_max_date) - month_number("last_value_date")).alias(
                "months_behind"
            ),
            _count_null_value_dates(
                "last_value_date IS NULL OR day > last_value_date"
            ).alias("trailing_nulls"),
        )
    )


def series_profile(series_dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Profile coverage, null counts and value range for every series in the dimension, across all entities."""
    pair_stats = facts.groupBy(*ENTITY_SERIES_KEY).agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(to_unscaled(F.col("value"))).alias("units"),
    )
    series_stats = pair_stats.groupBy("series_id").agg(
        F.count("*").alias("entities"),
        F.sum("row_count").alias("row_count"),
        F.expr("sum(row_count - value_count) AS null_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        exact_mean(overflow_safe_sum("units"), F.sum("value_count")).alias(
            "mean_value"
        ),
    )
    profiles = series_dim.select("series_id", "series_name").join(
        series_stats, "series_id", "left"
    )
    return profiles.fillna(0, ["entities", "row_count", "null_count"])


def find_spike_outliers(facts: DataFrame, factor: int = 10) -> DataFrame:
    """Find values that differ from the previous one by over ``factor`` times the pair's median absolute change.

    The lower median is used, so it is exact. A pair whose median change is zero has no outliers.
    """
    median_step = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY abs(step))").over(
        Window.partitionBy(*ENTITY_SERIES_KEY)
    )
    return (
        facts.filter("value IS NOT NULL")
        .select(*FACT_KEY, to_unscaled(F.col("value")).alias("value"))
        .withColumn(
            "step", F.col("value") - F.lag("value").over(entity_series_window())
        )
        .withColumn("typical_step", median_step.cast("long"))
        .filter(f"typical_step > 0 AND abs(step) > {factor} * typical_step")
        .withColumn("value", from_unscaled(F.col("value")))
        .withColumns(
            {
                name: from_unscaled(F.col(name), DIFFERENCE_TYPE)
                for name in ("step", "typical_step")
            }
        )
    )


def audit_inflation_lag(facts: DataFrame) -> DataFrame:
    """Find the dates on which inflation over twelve rows differs from inflation over a calendar year."""
    return (
        with_inflation(pivot_series(facts), row_yoy=percent_change)
        .withColumn("row_base_date", lag_twelve_rows("obs_date"))
        .withColumn(
            "calendar_base", value_at_year_offset("cpi_index", ["entity_id"], -1)
        )
        .withColumn(
            "calendar_yoy", percent_change(F.col("cpi_index"), F.col("calendar_base"))
        )
        .filter("row_yoy IS DISTINCT FROM calendar_yoy")
        .select(*WIDE_KEY, "row_base_date", "row_yoy", "calendar_yoy")
    )


def reconcile_inflation(facts: DataFrame) -> DataFrame:
    """Count mismatches per entity between the view's exact inflation and the snapshot's floating-point value."""
    return (
        with_inflation(
            pivot_series(facts), exact=percent_change, floating=float_percent_change
        )
        .withColumn("differs", F.expr("double(exact) != floating"))
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("view_rows"),
            F.count("differs").alias("compared_rows"),
            F.count_if("differs").alias("differing_rows"),
            F.expr("min(obs_date) FILTER (WHERE differs) AS first_differing_date"),
        )
    )


def _sketch_merge_group() -> Column:
    """Return the grouping key for a two-stage merge, since sketches are large and every task emits one per key."""
    return (F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merge_group")


def estimate_value_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate quantiles per series across all entities. Each is an observed value with an approximate rank."""
    sketches = (
        facts.filter("value IS NOT NULL")
        .select(
            "series_id",
            _sketch_merge_group(),
            to_unscaled(F.col("value")).alias("units"),
        )
        .groupBy("series_id", "merge_group")
        .agg(F.kll_sketch_agg_bigint("units", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("series_id")
        .agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    )
    quantiles = [
        from_unscaled(F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))).alias(
            name
        )
        for name, rank in VALUE_QUANTILES.items()
    ]
    return sketches.select(
        "series_id",
        F.kll_sketch_get_n_bigint("sketch").alias("value_count"),
        *quantiles,
    )


def estimate_yearly_coverage(facts: DataFrame) -> DataFrame:
    """Return each year's non-null value count and approximate distinct counts of entities, series and pairs."""
    distinct_keys = {
        "entity_count": ["entity_id"],
        "series_count": ["series_id"],
        "pair_count": ENTITY_SERIES_KEY,
    }
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*keys), SKETCH_BUCKET_BITS).alias(name)
        for name, keys in distinct_keys.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in distinct_keys
    ]
    return (
        facts.filter("value IS NOT NULL")
        .select(
            *ENTITY_SERIES_KEY,
            F.year("obs_date").alias("obs_year"),
            _sketch_merge_group(),
        )
        .groupBy("obs_year", "merge_group")
        .agg(F.count("*").alias("value_count"), *sketches)
        .groupBy("obs_year")
        .agg(F.sum("value_count").alias("value_count"), *estimates)
    )
