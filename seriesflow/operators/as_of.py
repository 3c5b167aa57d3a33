"""Point-in-time lookups of published values.

A plain as-of join is not enough, because retracting the latest value makes an older observation current again.
Each observation date's releases define its candidate value over time. Window functions run a tree reduction that
keeps the latest candidate in each group of dates, leaving one timeline per entity-series pair to resolve requests.

To handle skew, the timelines of hot keys are split into segments, each seeded with the values current at its
start. All reduction levels share one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.operators import skew
from seriesflow.operators.revisions import get_effective_releases
from seriesflow.operators.selection import get_latest_per_key, filter_by_series
from seriesflow.schemas import FACT_KEY, ENTITY_SERIES_KEY

TIMELINE_KEY = [*ENTITY_SERIES_KEY, skew.SEGMENT]

# Number of dates, or groups of dates, merged at each level of the tree reduction.
FAN_IN = 8


def values_as_of(
    requests: DataFrame, releases: DataFrame, series_ids: Sequence[str]
) -> DataFrame:
    """Return the latest non-null observation as of ``requested_at`` for each request and series."""
    request_times = requests.selectExpr(
        "request_id", "entity_id", "requested_at AS moment"
    )
    exploded_series = F.explode(F.lit(list(series_ids)))
    lookups = (
        request_times.drop("request_id")
        .distinct()
        .withColumn("series_id", exploded_series)
    )
    releases = filter_by_series(releases, series_ids)
    release_events = get_effective_releases(releases).withColumnRenamed(
        "released_at", "moment"
    )
    events = release_events.unionByName(lookups, allowMissingColumns=True)
    event_keys = releases.select(*ENTITY_SERIES_KEY).union(
        request_times.select("entity_id", exploded_series)
    )
    events = skew.split_into_segments(
        events, ENTITY_SERIES_KEY, "moment", sized_by=event_keys
    )
    date_count = releases.select("obs_date").distinct().count()
    lookup_results = _resolve_as_of_requests(
        events.unionByName(_carry_forward_releases(events)), date_count
    )
    series_requests = request_times.withColumn("series_id", exploded_series)
    joined_df = skew.salted_join(
        series_requests,
        lookup_results,
        [*ENTITY_SERIES_KEY, "moment"],
        "left",
        "request_id",
    )
    return joined_df.select("request_id", "series_id", "offer.*")


def _carry_forward_releases(events: DataFrame) -> DataFrame:
    """Replicate each release into every later segment that starts while the release is still current."""
    split_events = events.filter(skew.IS_SPLIT)
    last_segments = split_events.groupBy(*ENTITY_SERIES_KEY).agg(
        F.max(skew.SEGMENT).alias("until")
    )
    next_release_segment = F.lead(skew.SEGMENT).over(
        Window.partitionBy(*FACT_KEY).orderBy(skew.SEGMENT)
    )
    return (
        get_latest_per_key(
            split_events.filter("obs_date IS NOT NULL"),
            [*FACT_KEY, skew.SEGMENT],
            ["moment"],
        )
        .join(last_segments, ENTITY_SERIES_KEY)
        .withColumn("until", F.coalesce(next_release_segment, "until"))
        .filter(f"value IS NOT NULL AND until > {skew.SEGMENT}")
        .withColumn(
            skew.SEGMENT, F.expr(f"explode(sequence({skew.SEGMENT} + 1, until))")
        )
        .drop("until")
    )


def _resolve_as_of_requests(events: DataFrame, date_count: int) -> DataFrame:
    """Return the current observation (``offer``) for each lookup event. Lookups have null ``obs_date`` and ``slot``."""
    rank = F.dense_rank().over(
        Window.partitionBy(*TIMELINE_KEY).orderBy(F.asc_nulls_last("obs_date"))
    )
    candidates = events.select(
        *TIMELINE_KEY,
        "moment",
        F.when(F.isnotnull("obs_date"), rank - 1).alias("slot"),
        F.when(F.isnotnull("value"), F.struct("obs_date", "value", "release_id")).alias(
            "offer"
        ),
    )
    slot_count = date_count
    while slot_count > FAN_IN:
        grouped_df = candidates.withColumn("group", F.expr(f"slot div {FAN_IN}"))
        candidates = grouped_df.select(
            *TIMELINE_KEY, "moment", _latest_candidate("group"), "group"
        ).withColumnRenamed("group", "slot")
        slot_count = -(-slot_count // FAN_IN)
    return (
        candidates.withColumn("offer", _latest_candidate())
        .filter("slot IS NULL")
        .select(*ENTITY_SERIES_KEY, "moment", "offer")
    )


def _latest_candidate(*group_columns: str) -> Column:
    """Forward-fill each slot's candidate through the current ``moment`` and select the group's latest by date."""
    running_window = Window.partitionBy(*TIMELINE_KEY, *group_columns).orderBy("moment")
    # Wrap in a struct so a retraction (null offer) survives ignorenulls and overrides the previous value.
    slot_values = [
        F.when(F.col("slot") % FAN_IN == index, F.struct("offer"))
        for index in range(FAN_IN)
    ]
    return F.greatest(
        *[
            F.last(value, ignorenulls=True).over(running_window)["offer"]
            for value in slot_values
        ]
    ).alias("offer")
