"""Build fact rows from incoming batches: surrogate keys, audit timestamps and conflict resolution.

A batch has one row per fact key, with a ``value`` and optionally ``source_at`` and ``source_id``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriesflow.functions.dates import timestamp_literal
from seriesflow.schemas import FACT_KEY, FACTS, ENTITY_SERIES_KEY, PROVENANCE

# Entity-series pairs are hashed into this many buckets. Bucket n assigns the id offsets equal to n modulo this count.
NUM_ID_BUCKETS = 65_536


def _with_id_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.pmod(F.xxhash64(*ENTITY_SERIES_KEY), NUM_ID_BUCKETS))


def _id_bucket_window(*order_by: str) -> WindowSpec:
    return Window.partitionBy("lane").orderBy(*ENTITY_SERIES_KEY, *order_by)


def _surrogate_key(last_id: int, bucket_window: WindowSpec) -> Column:
    return (
        (F.row_number().over(bucket_window).cast("long") - 1) * NUM_ID_BUCKETS
        + F.col("lane")
        + (last_id + 1)
    )


def assign_surrogate_keys(
    df: DataFrame, id_column: str, last_id: int, order_by: list[str]
) -> DataFrame:
    """Add unique ids greater than ``last_id``. The ``order_by`` columns must uniquely identify a pair's rows.

    There is no global sort or counter. The ids have gaps but are deterministic for a given input, so a
    retried task generates the same ones.
    """
    return (
        _with_id_bucket(df)
        .withColumn(id_column, _surrogate_key(last_id, _id_bucket_window(*order_by)))
        .drop("lane")
    )


def _with_provenance(batch: DataFrame) -> DataFrame:
    missing_fields = [field for field in PROVENANCE if field.name not in batch.columns]
    return batch.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def build_fact_inserts(batch: DataFrame, last_id: int, run_at: datetime) -> DataFrame:
    """Build fact rows for a batch whose keys are all new."""
    run_timestamp = timestamp_literal(run_at)
    with_ids = assign_surrogate_keys(batch, "observation_id", last_id, ["obs_date"])
    return _with_provenance(with_ids).withColumns(
        {"loaded_at": run_timestamp, "updated_at": run_timestamp}
    )


def build_fact_upserts(
    batch: DataFrame,
    existing: DataFrame,
    last_id: int,
    run_at: datetime,
    newest_wins: bool = False,
) -> DataFrame:
    """Build the fact rows that a batch inserts or updates, each with its ``previous`` row, if any.

    An existing key takes the incoming value, even if it is unchanged or null, and keeps its id and
    ``loaded_at``. With ``newest_wins``, an update is ignored unless its source is newer than the existing
    row's, which makes the upsert idempotent and independent of batch order.

    Existing and incoming rows are sorted together, so a single shuffle both matches keys and assigns ids.
    """
    provenance = F.struct(*PROVENANCE.names)
    existing_row = F.struct(
        "observation_id", "value", "loaded_at", provenance.alias("source")
    )
    combined = (
        _with_provenance(batch)
        .withColumn("delivered", F.lit(True))
        .unionByName(
            existing.select(*FACT_KEY, existing_row.alias("stored")),
            allowMissingColumns=True,
        )
    )
    bucket_window = _id_bucket_window("obs_date", "delivered")
    fact_key = F.struct(*FACT_KEY)
    previous = F.when(
        F.lag(fact_key).over(bucket_window) == fact_key,
        F.lag("stored").over(bucket_window),
    )
    matched = _with_id_bucket(combined).withColumns(
        {"previous": previous, "fresh_id": _surrogate_key(last_id, bucket_window)}
    )
    if newest_wins:
        matched = matched.filter(
            F.isnull("previous") | (provenance > F.col("previous.source"))
        )

    run_timestamp = timestamp_literal(run_at)
    audit_columns = {
        "observation_id": F.coalesce("previous.observation_id", "fresh_id"),
        "loaded_at": F.coalesce("previous.loaded_at", run_timestamp),
        "updated_at": run_timestamp,
    }
    return (
        matched.filter("delivered")
        .withColumns(audit_columns)
        .select(*FACTS.names, "previous")
    )


def describe_changes(upserts: DataFrame) -> DataFrame:
    """Label ``build_fact_upserts`` rows as ``inserted``, ``revised`` or ``unchanged``, with old and new values."""
    return upserts.selectExpr(
        *FACT_KEY,
        "previous.value AS old_value",
        "value AS new_value",
        """CASE WHEN previous IS NULL THEN 'inserted'
                WHEN value <=> previous.value THEN 'unchanged'
                ELSE 'revised'
           END AS action""",
    )
