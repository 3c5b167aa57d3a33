"""Load planning based on the high-water mark of each entity-series pair.

The stored dates are the only state between runs, so any interrupted load can be restarted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.domain import HISTORY_START
from seriesflow.functions.aggregates import date_if_not_null, latest_non_null
from seriesflow.functions.numbers import overflows, stored_value
from seriesflow.operators import responses as answers
from seriesflow.operators.catalog import get_catalog_pairs
from seriesflow.operators.quality import MAX_NULL_RATIO, normalize_missing_values
from seriesflow.operators.skew import salted_join
from seriesflow.schemas import FACT_KEY, ENTITY_SERIES_KEY


def get_high_water_marks(facts: DataFrame) -> DataFrame:
    """Return each pair's ``last_date``. Rows with null values count too, so they are not requested again."""
    return facts.groupBy(*ENTITY_SERIES_KEY).agg(F.max("obs_date").alias("last_date"))


def get_latest_values(facts: DataFrame) -> DataFrame:
    """Return each pair's high-water mark, latest non-null value and that value's date."""
    return facts.groupBy(*ENTITY_SERIES_KEY).agg(
        F.max("obs_date").alias("last_date"),
        F.max(date_if_not_null("value")).alias("value_date"),
        latest_non_null("value").alias("latest_value"),
    )


def start_date(lookback_months: int = 0) -> Column:
    """Return the day after ``last_date`` minus the lookback, or ``HISTORY_START`` if nothing is stored."""
    return F.coalesce(
        F.add_months(F.date_add("last_date", 1), -lookback_months), F.lit(HISTORY_START)
    )


def get_resume_dates(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the catalog pairs with their ``last_date`` and the ``start_date`` of their next request."""
    with_last_date = get_catalog_pairs(catalog).join(
        get_high_water_marks(facts), ENTITY_SERIES_KEY, "left"
    )
    return with_last_date.withColumn("start_date", start_date())


def filter_from_start_date(
    staged: DataFrame, facts: DataFrame, lookback_months: int = 0
) -> DataFrame:
    """Keep the staged rows dated on or after their pair's start date."""
    dated_rows = normalize_missing_values(staged).filter("obs_date IS NOT NULL")
    with_last_date = salted_join(
        dated_rows, get_high_water_marks(facts), ENTITY_SERIES_KEY, "left", "staged_id"
    )
    return with_last_date.filter(
        F.col("obs_date") >= start_date(lookback_months)
    ).select(*staged.columns)


def get_lookback_rows(
    staged: DataFrame, facts: DataFrame, lookback_months: int
) -> DataFrame:
    """Return the latest staged value per fact key in the lookback window, dropping keys where it overflows."""
    return (
        filter_from_start_date(staged, facts, lookback_months)
        .groupBy(*FACT_KEY)
        .agg(F.max_by("value", "staged_id").alias("value"))
        .filter(F.isnull("value") | ~overflows("value"))
        .withColumn("value", stored_value(F.col("value")))
    )


def plan_incremental_load(
    catalog: DataFrame, responses: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return one row per catalog pair with the new ``records`` from its latest response and an ``outcome``.

    Only pairs whose outcome is ``loaded`` are stored. One pair's failure never affects another.
    """
    outcome = (
        F.when(F.isnull("entry_id"), "bad_entry")
        .when(F.isnull("response_id"), "no_response")
        .when(F.isnotnull("problem"), F.col("problem"))
        .when(F.size("records") == 0, "empty")
        .when(answers.has_duplicate_dates(), "duplicate_date")
        .when(answers.has_overflow(), "overflow")
        .otherwise("loaded")
    )
    return (
        get_resume_dates(catalog, facts)
        .join(
            answers.parse_responses(answers.get_latest_responses(responses)),
            ENTITY_SERIES_KEY,
            "left",
        )
        .withColumn(
            "records",
            F.expr("filter(records, record -> record.obs_date >= start_date)"),
        )
        .withColumn("outcome", outcome)
        .selectExpr(
            *ENTITY_SERIES_KEY,
            "start_date",
            "response_id",
            "outcome",
            "if(outcome IN ('bad_entry', 'no_response'), 0L, received) AS rows_received",
            "if(outcome = 'loaded', size(records), 0L) AS rows_upserted",
            "fetched_at",
            "records",
        )
    )


def plan_full_load(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``records``, ``outcome`` and ``reason`` for each valid pair with a full-history response.

    A pair that fails basic validation is ``skipped``. One that cannot be read or stored is ``stopped``.
    The rest are ``loaded``, unless ``mark_unreached_pairs`` later overrides the outcome.
    """
    history_responses = answers.get_latest_responses(
        responses.filter(F.col("observation_start") == HISTORY_START)
    )
    null_ratio = F.expr(
        "size(filter(records, record -> record.number IS NULL)) / received"
    )
    reason = (
        F.when(F.isnotnull("problem"), F.col("problem"))
        .when(F.expr("received = 0"), "empty")
        .when(F.expr("size(records) < received"), "null_date")
        .when(null_ratio > MAX_NULL_RATIO, "null_share")
        .when(answers.has_duplicate_dates(), "duplicate_date")
        .when(answers.has_overflow(), "overflow")
    )
    return (
        get_catalog_pairs(catalog)
        .filter("entry_id IS NOT NULL")
        .join(answers.parse_responses(history_responses), ENTITY_SERIES_KEY)
        .withColumn("reason", reason)
        .selectExpr(
            *ENTITY_SERIES_KEY,
            "entry_id",
            "response_id",
            """CASE WHEN reason IS NULL THEN 'loaded'
                    WHEN reason IN ('null_share', 'duplicate_date') THEN 'skipped'
                    ELSE 'stopped'
               END AS outcome""",
            "reason",
            "fetched_at",
            "records",
        )
    )


def mark_unreached_pairs(plan: DataFrame) -> DataFrame:
    """Mark pairs after an entity's first ``stopped`` pair as ``not_reached``, as pairs load in catalog order."""
    first_stops = (
        plan.filter("outcome = 'stopped'")
        .groupBy("entity_id")
        .agg(F.min("entry_id").alias("stop_entry"))
    )
    return (
        salted_join(plan, first_stops, ["entity_id"], "left", "entry_id")
        .withColumn(
            "outcome", F.expr("if(entry_id > stop_entry, 'not_reached', outcome)")
        )
        .withColumn(
            "rows_upserted", F.expr("if(outcome = 'loaded', size(records), 0L)")
        )
        .drop("stop_entry")
    )


def get_replay_rows(validated_responses: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the rows that one incremental load per valid response, run in arrival order, would insert.

    No loop is needed: the high-water mark for a response is the latest date stored or received before it.
    Among responses with the same end date, only the first can add rows. Deduplicating on that date
    bounds a pair's window size by the number of calendar dates, however often the pair was polled.
    """
    response = F.struct(*answers.ARRIVAL_ORDER, "records")
    first_per_end_date = (
        validated_responses.filter("problem IS NULL AND size(records) > 0")
        .groupBy(*ENTITY_SERIES_KEY, F.array_max("records.obs_date").alias("reach"))
        .agg(F.min_by(response, F.struct(*answers.ARRIVAL_ORDER)).alias("delivery"))
        .select(*ENTITY_SERIES_KEY, "reach", "delivery.*")
    )
    preceding_window = (
        Window.partitionBy(*ENTITY_SERIES_KEY)
        .orderBy(*answers.ARRIVAL_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_records = (
        first_per_end_date.join(get_high_water_marks(facts), ENTITY_SERIES_KEY, "left")
        .withColumn(
            "start_date",
            F.greatest(
                start_date(), F.date_add(F.max("reach").over(preceding_window), 1)
            ),
        )
        .withColumn(
            "records",
            F.expr("filter(records, record -> record.obs_date >= start_date)"),
        )
    )
    return answers.fact_rows(new_records)
