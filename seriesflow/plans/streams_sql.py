"""DuckDB reference SQL for the queries in ``streams`` after all available input is processed."""

from seriesflow.plans.shared_sql import (
    OUT_OF_RANGE,
    LATEST_RELEASES_CTE,
    RESPONSES_CTE,
    BELOW_RANGE,
    VALID_RECORDS_CTE,
    VIEW_COLUMNS,
    upserted,
    build_view_cte,
)

STREAM_INGEST = f"""
WITH {VALID_RECORDS_CTE},
known AS (SELECT * FROM delivered SEMI JOIN dim_series USING (series_id)),
{upserted("known")}
SELECT entity_id, series_id, obs_date, value, response_id FROM upserted"""

STREAM_RESPONSE_HEALTH = f"""
WITH {RESPONSES_CTE}
SELECT fetched_at::DATE AS fetch_date, count(*) AS responses,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status NOT IN (200, 429)) AS http_errors,
       count(*) FILTER (verdict IN ('not_object', 'missing_key', 'not_array')) AS bad_payloads,
       count(*) FILTER (verdict = 'empty') AS empty_payloads,
       count(*) FILTER (verdict = 'ok') AS good_payloads,
       coalesce(sum(record_count), 0)::BIGINT AS record_count
FROM responses GROUP BY fetch_date"""

STREAM_INDICATOR_VIEW = f"""
WITH {LATEST_RELEASES_CTE}, {upserted("released")}, {build_view_cte("upserted")}
SELECT {VIEW_COLUMNS} FROM indicators"""

STREAM_LATEST_VALUES = f"""
WITH {LATEST_RELEASES_CTE}
SELECT entity_id, series_id, max(obs_date) AS last_date,
       max(obs_date) FILTER (value IS NOT NULL) AS value_date, arg_max(value, obs_date) AS latest_value
FROM released GROUP BY entity_id, series_id"""

STREAM_RANGE_ALERTS = f"""
SELECT DISTINCT release_id, entity_id, series_id, obs_date, value, released_at,
       if({BELOW_RANGE}, 'low', 'high') AS side
FROM observation_releases JOIN quality_rules USING (series_id)
WHERE {OUT_OF_RANGE}"""
