"""Key columns and explicit schemas for the tables the library reads and writes. Schemas are never inferred."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ENTITY_SERIES_KEY = ["entity_id", "series_id"]
FACT_KEY = ["entity_id", "series_id", "obs_date"]
WIDE_KEY = ["entity_id", "obs_date"]

VALUE_TYPE = DecimalType(12, 4)
DIFFERENCE_TYPE = DecimalType(13, 4)
PERCENT_TYPE = DecimalType(20, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


OBSERVATIONS = build_schema(
    observation_id=LongType(),
    entity_id=LongType(),
    series_id=StringType(),
    obs_date=DateType(),
    value=VALUE_TYPE,
    loaded_at=TimestampNTZType(),
    updated_at=TimestampNTZType(),
)

# Timestamp and ID of the response or release that set a fact's value. Null for values from other sources.
PROVENANCE = build_schema(source_at=TimestampNTZType(), source_id=LongType())

FACTS = StructType([*OBSERVATIONS, *PROVENANCE])

DIM_SERIES = build_schema(
    series_id=StringType(),
    series_name=StringType(),
    description=StringType(),
    units=StringType(),
    frequency=StringType(),
    created_at=TimestampNTZType(),
)

SERIES_CATALOG = build_schema(
    entry_id=LongType(),
    entity_id=LongType(),
    series_id=StringType(),
    series_name=StringType(),
    description=StringType(),
    units=StringType(),
    frequency=StringType(),
)

QUALITY_RULES = build_schema(
    series_id=StringType(), lo=DoubleType(), hi=DoubleType(), min_rows=LongType()
)

API_RESPONSES = build_schema(
    response_id=LongType(),
    entity_id=LongType(),
    series_id=StringType(),
    observation_start=DateType(),
    fetched_at=TimestampNTZType(),
    http_status=IntegerType(),
    body=StringType(),
    error_text=StringType(),
)

STAGED_OBSERVATIONS = build_schema(
    staged_id=LongType(),
    entity_id=LongType(),
    series_id=StringType(),
    obs_date=DateType(),
    value=DoubleType(),
)

OBSERVATION_RELEASES = build_schema(
    release_id=LongType(),
    entity_id=LongType(),
    series_id=StringType(),
    obs_date=DateType(),
    value=VALUE_TYPE,
    released_at=TimestampNTZType(),
)

SNAPSHOT_FILES = build_schema(
    entity_id=LongType(), exported_at=TimestampNTZType(), content=StringType()
)

DASHBOARD_REQUESTS = build_schema(
    request_id=LongType(),
    entity_id=LongType(),
    year_from=IntegerType(),
    year_to=IntegerType(),
    requested_at=TimestampNTZType(),
)

INDICATOR_VIEW = build_schema(
    entity_id=LongType(),
    obs_date=DateType(),
    fed_funds_rate=VALUE_TYPE,
    cpi_yoy=PERCENT_TYPE,
    unemployment=VALUE_TYPE,
    is_recession=ShortType(),
)

# The materialized view includes the price index so it can be refreshed without reading the fact table.
WIDE_TABLE = StructType([*INDICATOR_VIEW, StructField("cpi_index", VALUE_TYPE)])

SNAPSHOT = build_schema(
    entity_id=LongType(),
    obs_date=DateType(),
    cpi_index=DoubleType(),
    fed_funds_rate=DoubleType(),
    unemployment=DoubleType(),
    is_recession=DoubleType(),
    cpi_yoy=DoubleType(),
)

REJECTED_RESPONSES = build_schema(
    response_id=LongType(),
    entity_id=LongType(),
    series_id=StringType(),
    fetched_at=TimestampNTZType(),
    reason=StringType(),
    rows_received=LongType(),
)

WARNINGS = build_schema(
    response_id=LongType(),
    entity_id=LongType(),
    series_id=StringType(),
    check_name=StringType(),
    observed=DoubleType(),
    threshold=DoubleType(),
)

RESPONSE_LOG = build_schema(
    response_id=LongType(),
    fetch_date=DateType(),
    http_status=IntegerType(),
    record_count=LongType(),
)

DAILY_HEALTH = build_schema(
    fetch_date=DateType(),
    responses=LongType(),
    timeouts=LongType(),
    throttled=LongType(),
    http_errors=LongType(),
    bad_payloads=LongType(),
    empty_payloads=LongType(),
    good_payloads=LongType(),
    record_count=LongType(),
)

LATEST_VALUES = build_schema(
    entity_id=LongType(),
    series_id=StringType(),
    last_date=DateType(),
    value_date=DateType(),
    latest_value=VALUE_TYPE,
)

RANGE_ALERTS = StructType([*OBSERVATION_RELEASES, StructField("side", StringType())])
