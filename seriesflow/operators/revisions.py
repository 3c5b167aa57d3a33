"""Derive revision history from the release log and detect revisions missing from the store.

Releases are ordered by ``released_at``, then ``release_id``. Rows with the same ``release_id`` are duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators import skew
from seriesflow.operators.incremental import get_high_water_marks
from seriesflow.operators.narrowing import build_pruning_filter
from seriesflow.operators.selection import get_latest_per_key
from seriesflow.schemas import FACT_KEY, ENTITY_SERIES_KEY, PROVENANCE


def get_latest_releases(releases: DataFrame) -> DataFrame:
    """Return each observation's latest published value as a fact row ready to upsert."""
    updates = releases.selectExpr(
        *FACT_KEY, "value", "released_at AS source_at", "release_id AS source_id"
    )
    return get_latest_per_key(updates, FACT_KEY, PROVENANCE.names)


def get_effective_releases(releases: DataFrame) -> DataFrame:
    """Deduplicate by observation and ``released_at``. The highest ``release_id`` supersedes the others."""
    return releases.groupBy(*FACT_KEY, "released_at").agg(
        F.max_by("value", "release_id").alias("value"),
        F.max("release_id").alias("release_id"),
    )


def missed_revisions(releases: DataFrame, facts: DataFrame) -> DataFrame:
    """Return unapplied changes at or before a pair's high-water mark, which incremental loads never fetch."""
    pruning_filter = build_pruning_filter(releases, ENTITY_SERIES_KEY, by_date=True)
    stored = pruning_filter(facts).selectExpr(
        *FACT_KEY, "value AS stored_value", "updated_at"
    )
    return (
        get_latest_releases(releases)
        .join(stored, FACT_KEY, "left")
        .filter(
            "updated_at IS NULL OR (source_at > updated_at AND value IS DISTINCT FROM stored_value)"
        )
        .join(get_high_water_marks(facts), ENTITY_SERIES_KEY)
        .filter("obs_date <= last_date")
        .selectExpr(
            *FACT_KEY,
            """CASE WHEN updated_at IS NULL THEN 'backfill'
                    WHEN stored_value IS NULL THEN 'filled'
                    WHEN value IS NULL THEN 'withdrawn'
                    ELSE 'revised'
               END AS kind""",
            "stored_value",
            "value AS released_value",
            "source_at AS released_at",
        )
    )


def build_revision_history(releases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each observation, with each version valid over ``[valid_from, valid_to)``."""
    segmented = skew.split_into_segments(
        get_effective_releases(releases), FACT_KEY, "released_at", sized_by=releases
    )
    segment_window = skew.segment_window(FACT_KEY, "released_at")
    preceding_window = skew.preceding_segments_window(FACT_KEY)
    following_window = skew.following_segments_window(FACT_KEY)

    # Wrap the value in a struct to distinguish a withdrawn (null) value from having no previous release.
    value_struct = F.struct("value")
    prev_segment_value = F.last(
        F.struct(F.max_by("value", "released_at").alias("value"))
    ).over(preceding_window)
    value_changes = (
        skew.with_cross_segment_aggregates(
            segmented, FACT_KEY, last_before=prev_segment_value
        )
        .withColumn(
            "previous",
            F.coalesce(F.lag(value_struct).over(segment_window), "last_before"),
        )
        .filter(~value_struct.eqNullSafe(F.col("previous")))
    )
    return skew.with_cross_segment_aggregates(
        value_changes,
        FACT_KEY,
        versions_before=F.sum(F.count("*")).over(preceding_window),
        first_after=F.min(F.min("released_at")).over(following_window),
    ).select(
        *FACT_KEY,
        (
            F.expr("int(coalesce(versions_before, 0))")
            + F.row_number().over(segment_window)
        ).alias("version_no"),
        "value",
        F.col("released_at").alias("valid_from"),
        F.coalesce(F.lead("released_at").over(segment_window), "first_after").alias(
            "valid_to"
        ),
    )


def compute_revision_stats(releases: DataFrame) -> DataFrame:
    """For each series, count observations revised since their first release and summarize revision size and delay."""
    release = F.struct("released_at", "release_id", "value")
    return (
        releases.filter("value IS NOT NULL")
        .distinct()
        .groupBy(*FACT_KEY)
        .agg(
            F.count("*").alias("releases"),
            (F.max(release)["value"] - F.min(release)["value"]).alias("revision"),
            F.datediff(F.max("released_at"), "obs_date").alias("delay_days"),
        )
        .groupBy("series_id")
        .agg(
            F.count("*").alias("key_count"),
            F.sum("releases").alias("release_count"),
            F.expr("count_if(revision != 0) AS revised_count"),
            F.sum("revision").alias("net_revision"),
            F.max(F.abs("revision")).alias("max_abs_revision"),
            F.expr("max(delay_days) FILTER (WHERE revision != 0) AS max_delay_days"),
        )
    )
