"""DuckDB reference SQL for the ``exchange`` queries."""

from seriesflow.plans.shared_sql import (
    ACCEPTED_CTE,
    ELEMENTS_CTE,
    RESPONSES_CTE,
    SNAPSHOT_CTE,
    SNAPSHOT_LINES_CTE,
    try_cast_finite_double,
    stored,
    upserted,
)

RESPONSE_CHECK = f"""
WITH {RESPONSES_CTE}
SELECT response_id, entity_id, series_id, verdict, record_count FROM responses"""

RESPONSE_FIELD_DRIFT = f"""
WITH {RESPONSES_CTE},
objects AS (
    SELECT response_id, fetched_at, 'body' AS level, 0 AS pos, document::JSON AS object
    FROM responses WHERE verdict NOT IN ('http_error', 'not_object')
    UNION ALL
    SELECT response_id, fetched_at, 'observation', unnest(range(record_count)),
           unnest(json_extract(document, '$.observations[*]'))
    FROM responses WHERE verdict = 'ok'),
members AS (
    SELECT DISTINCT ON (response_id, level, pos, field_name) *
    FROM (SELECT response_id, fetched_at, level, pos, unnest(json_keys(object)) AS field_name,
                 unnest(json_type(object, '$.*')) AS kind, unnest(range(len(json_keys(object)))) AS place
          FROM objects WHERE json_type(object) = 'OBJECT')
    ORDER BY place DESC)
SELECT level, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS occurrences, count(DISTINCT response_id) AS responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members GROUP BY ALL"""

RESPONSE_FLATTEN = f"""
WITH {ELEMENTS_CTE}
SELECT response_id, pos, entity_id, series_id, date_text, value_text FROM elements"""

CLEAN_NORMALIZE = f"""
WITH {ELEMENTS_CTE}
SELECT response_id, pos, entity_id, series_id, obs_date, {try_cast_finite_double("digits")} AS value
FROM records
QUALIFY bool_and(obs_date IS NOT NULL) OVER (PARTITION BY response_id)"""

SNAPSHOT_EXPORT = f"WITH {SNAPSHOT_CTE} SELECT * FROM snapshot"

SNAPSHOT_CSV_SCAN = f"""
WITH {SNAPSHOT_LINES_CTE}
SELECT entity_id, obs_date,
       {try_cast_finite_double("cpi_index")} AS cpi_index,
       {try_cast_finite_double("fed_funds_rate")} AS fed_funds_rate,
       {try_cast_finite_double("unemployment")} AS unemployment,
       {try_cast_finite_double("is_recession")} AS is_recession,
       {try_cast_finite_double("cpi_yoy")} AS cpi_yoy
FROM lines"""

SNAPSHOT_RESTORE = f"""
WITH {SNAPSHOT_LINES_CTE},
restored AS (
    SELECT entity_id, series_id, obs_date, max({stored("digits")}) AS value
    FROM (SELECT entity_id, obs_date, unnest(['CPIAUCSL', 'FEDFUNDS', 'UNRATE', 'USREC']) AS series_id,
                 unnest([cpi_index, fed_funds_rate, unemployment, is_recession]) AS digits
          FROM lines)
    GROUP BY ALL)
SELECT entity_id, series_id, obs_date, value, 'store' AS source FROM observations
UNION ALL
SELECT entity_id, series_id, obs_date, value, 'snapshot'
FROM restored ANTI JOIN observations USING (entity_id, series_id, obs_date)
WHERE value IS NOT NULL"""

DATABASE_SCAN = "SELECT entity_id, series_id, obs_date, value FROM observations"

DATABASE_UPSERT = f"""
WITH {ACCEPTED_CTE}, {upserted("accepted")}
SELECT entity_id, series_id, obs_date, value FROM upserted"""
