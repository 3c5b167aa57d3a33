"""Fetch the series in the catalog and write the raw API responses to the landing zone."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators.incremental import get_resume_dates
from seriesflow.runtime import utc_now
from seriesflow.schemas import API_RESPONSES, ENTITY_SERIES_KEY
from seriesflow.sources.inputs import STREAM_OPTIONS
from seriesflow.sources.service import Service

log = logging.getLogger(__name__)

OUTCOME_SQL = """CASE WHEN response_id IS NULL THEN 'no_response'
                  WHEN http_status IS NULL THEN 'timeout'
                  WHEN http_status = 200 THEN 'ok'
                  ELSE 'http_error' END"""


def extract(
    catalog: DataFrame,
    facts: DataFrame,
    service: Service,
    landing_dir: str,
    full_history: bool = False,
) -> DataFrame:
    """Fetch each catalog pair from its resume date, or from 1950, and write the responses to a new batch directory.

    Persisting the responses first lets validation and loading read identical data without repeating the requests.
    Returns the written rows, each with its ``outcome``.
    """
    resume_dates = get_resume_dates(catalog, facts.limit(0) if full_history else facts)
    requests = resume_dates.selectExpr(
        *ENTITY_SERIES_KEY, "start_date AS observation_start"
    )
    responses = service.answer(requests).withColumn("outcome", F.expr(OUTCOME_SQL))
    batch_dir = (
        f"{landing_dir.rstrip('/')}/{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    responses.write.parquet(batch_dir)
    log.info("Landed the answers in %s", batch_dir)
    return catalog.sparkSession.read.schema(responses.schema).parquet(batch_dir)


def read_landed_responses(
    spark: SparkSession, landing_dir: str, stream: bool = False
) -> DataFrame:
    """Read all extracted responses under ``landing_dir`` as a batch or streaming DataFrame."""
    reader = (
        spark.readStream.options(**STREAM_OPTIONS) if stream else spark.read
    ).schema(API_RESPONSES)
    return (
        reader.option("recursiveFileLookup", "true")
        .parquet(landing_dir)
        .filter("response_id IS NOT NULL")
    )
