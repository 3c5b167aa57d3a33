"""DuckDB reference SQL for the queries in ``loading``."""

from seriesflow.plans.shared_sql import (
    ACCEPTED_CTE,
    ELEMENTS_CTE,
    LISTED,
    WATERMARKS_CTE,
    STAGED_CTE,
    VALID_RECORDS_CTE,
    IS_VALID_CATALOG_ENTRY,
    VIEW_COLUMNS,
    build_view_cte,
)

STORE_SETUP = f"""
SELECT series_id, series_name, description, units, frequency, false AS is_new FROM dim_series
UNION ALL (
    SELECT DISTINCT ON (series_id) series_id, series_name, description, units, frequency, true
    FROM series_catalog ANTI JOIN dim_series USING (series_id)
    WHERE {IS_VALID_CATALOG_ENTRY}
    ORDER BY entry_id)"""

_RESUME_CTES = f"""{LISTED}, {WATERMARKS_CTE},
resumed AS (
    SELECT *, coalesce(last_date + 1, DATE '1950-01-01') AS start_date
    FROM listed LEFT JOIN marks USING (entity_id, series_id))"""

RESUME_DATES = f"""
WITH {_RESUME_CTES}
SELECT entity_id, series_id, last_date, start_date::VARCHAR AS observation_start FROM resumed"""

API_EXTRACT = rf"""
WITH {_RESUME_CTES}
SELECT DISTINCT ON (entity_id, series_id)
       entity_id, series_id, observation_start, response_id, http_status, body,
       regexp_replace(error_text, 'api_key=[^&[:space:]]*', 'api_key=***', 'g') AS error_text,
       CASE WHEN response_id IS NULL THEN 'no_response' WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status = 200 THEN 'ok' ELSE 'http_error' END AS outcome
FROM (SELECT entity_id, series_id, start_date AS observation_start FROM resumed)
LEFT JOIN api_responses USING (entity_id, series_id, observation_start)
ORDER BY fetched_at DESC, response_id DESC"""

_INCREMENTAL_CTES = f"""{_RESUME_CTES}, {ELEMENTS_CTE},
asked AS (
    SELECT DISTINCT ON (entity_id, series_id)
           entity_id, series_id, entry_id, start_date, response_id, verdict, record_count
    FROM resumed LEFT JOIN responses USING (entity_id, series_id)
    ORDER BY fetched_at DESC, response_id DESC),
kept AS (SELECT records.* FROM records JOIN asked USING (response_id) WHERE obs_date >= start_date),
judged AS (
    SELECT *, CASE
        WHEN entry_id IS NULL THEN 'bad_entry'
        WHEN response_id IS NULL THEN 'no_response'
        WHEN verdict = 'http_error' THEN 'http_error'
        WHEN record_count IS NULL THEN 'bad_payload'
        WHEN response_id IN (SELECT response_id FROM records WHERE obs_date IS NULL) THEN 'bad_date'
        WHEN response_id NOT IN (SELECT response_id FROM kept) THEN 'empty'
        WHEN response_id IN (SELECT response_id FROM kept GROUP BY response_id, obs_date HAVING count(*) > 1)
            THEN 'duplicate_date'
        WHEN response_id IN (SELECT response_id FROM kept WHERE overflows) THEN 'overflow'
        ELSE 'loaded' END AS outcome
    FROM asked)"""

INCREMENTAL_LOAD = f"""
WITH {_INCREMENTAL_CTES}
SELECT entity_id, series_id, obs_date, value, false AS is_new FROM observations
UNION ALL
SELECT entity_id, series_id, obs_date, value, true FROM kept
WHERE response_id IN (SELECT response_id FROM judged WHERE outcome = 'loaded')"""

INCREMENTAL_LOAD_REPORT = f"""
WITH {_INCREMENTAL_CTES}
SELECT entity_id, series_id, start_date, response_id, outcome,
       if(outcome = 'bad_entry', 0, coalesce(record_count, 0)) AS rows_received,
       if(outcome = 'loaded', kept_rows, 0) AS rows_upserted
FROM judged LEFT JOIN (SELECT response_id, count(*) AS kept_rows FROM kept GROUP BY ALL) USING (response_id)"""

FULL_LOAD = f"""
WITH {LISTED}, {ELEMENTS_CTE},
asked AS (
    SELECT DISTINCT ON (entity_id, series_id) entity_id, entry_id, response_id, record_count
    FROM listed JOIN responses USING (entity_id, series_id)
    WHERE entry_id IS NOT NULL AND observation_start = DATE '1950-01-01'
    ORDER BY fetched_at DESC, response_id DESC),
judged AS (
    SELECT asked.entity_id, entry_id, response_id, CASE
        WHEN count(obs_date) = 0 OR count(obs_date) < record_count THEN 'stop'
        WHEN 20 * (record_count - count(digits)) > record_count THEN 'skip'
        WHEN count(DISTINCT obs_date) < record_count THEN 'skip'
        WHEN bool_or(overflows) THEN 'stop'
        ELSE 'load' END AS outcome
    FROM asked LEFT JOIN records USING (response_id)
    GROUP BY asked.entity_id, entry_id, response_id, record_count),
loaded AS (
    SELECT * FROM records WHERE response_id IN (
        SELECT response_id FROM judged
        QUALIFY outcome = 'load' AND NOT bool_or(outcome = 'stop') OVER (PARTITION BY entity_id ORDER BY entry_id)))
SELECT entity_id, series_id, obs_date, if(response_id IS NULL, observations.value, loaded.value) AS value,
       CASE WHEN response_id IS NULL THEN 'kept' WHEN observation_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM observations FULL JOIN loaded USING (entity_id, series_id, obs_date)"""

SCHEDULED_LOAD_REPLAY = f"""
WITH {VALID_RECORDS_CTE}, {WATERMARKS_CTE},
reaches AS (SELECT entity_id, series_id, fetched_at, response_id, max(obs_date) AS reach FROM usable GROUP BY ALL)
SELECT entity_id, series_id, obs_date, value, response_id
FROM usable LEFT JOIN marks USING (entity_id, series_id)
WHERE obs_date > coalesce(last_date, DATE '1949-12-31') AND NOT EXISTS (
    FROM reaches earlier
    WHERE earlier.entity_id = usable.entity_id AND earlier.series_id = usable.series_id
      AND (earlier.fetched_at, earlier.response_id) < (usable.fetched_at, usable.response_id)
      AND earlier.reach >= usable.obs_date)"""

RESPONSES_TO_DASHBOARD = f"""
WITH {VALID_RECORDS_CTE}, {build_view_cte("delivered")}
SELECT {VIEW_COLUMNS} FROM indicators"""

INCREMENTAL_FILTER = f"""
WITH {STAGED_CTE}, {WATERMARKS_CTE}
SELECT staged_id, entity_id, series_id, obs_date, value
FROM staged LEFT JOIN marks USING (entity_id, series_id)
WHERE obs_date > coalesce(last_date, DATE '1949-12-31')"""

# Surrogate keys for inserted rows are implementation-defined, so they are null here.
UPSERT_WITHOUT_NEW_IDS = f"""
WITH {ACCEPTED_CTE}
SELECT entity_id, series_id, obs_date, observation_id,
       if(accepted.obs_date IS NULL, observations.value, accepted.value) AS value,
       coalesce(loaded_at, TIMESTAMP '2026-02-01') AS loaded_at,
       if(accepted.obs_date IS NULL, updated_at, TIMESTAMP '2026-02-01') AS updated_at,
       CASE WHEN accepted.obs_date IS NULL THEN 'kept' WHEN observation_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM observations FULL JOIN accepted USING (entity_id, series_id, obs_date)"""


def _published_view_sql(load_no: int, fact_table: str) -> str:
    return f"""(
    WITH {build_view_cte(fact_table)}
    SELECT {load_no} AS load_no, entity_id, obs_date, fact_rows, fed_funds_rate, unemployment, cpi_yoy,
           cpi_index::DOUBLE AS cpi_index, flag::DOUBLE AS is_recession
    FROM indicators NATURAL JOIN (SELECT entity_id, obs_date, count(*) AS fact_rows FROM {fact_table} GROUP BY ALL))"""


PUBLISHED_STORE = f"""
WITH {ACCEPTED_CTE},
first_load AS (
    SELECT entity_id, series_id, obs_date, value FROM observations WHERE series_id IN (SELECT series_id FROM dim_series)
    WINDOW batch AS (PARTITION BY entity_id, series_id)
    QUALIFY count(DISTINCT obs_date) OVER batch = count(*) OVER batch),
second_load AS (
    SELECT * FROM accepted UNION ALL SELECT * FROM first_load ANTI JOIN accepted USING (entity_id, series_id, obs_date))
{_published_view_sql(1, "first_load")} UNION ALL {_published_view_sql(2, "second_load")}"""

APPLY_REVISIONS = f"""
WITH {STAGED_CTE}, {WATERMARKS_CTE},
winners AS (
    SELECT DISTINCT ON (entity_id, series_id, obs_date) entity_id, series_id, obs_date, stored_value, overflows
    FROM staged LEFT JOIN marks USING (entity_id, series_id)
    WHERE obs_date >= coalesce((last_date + 1) - INTERVAL 12 MONTH, DATE '1950-01-01')
    ORDER BY staged_id DESC)
SELECT entity_id, series_id, obs_date, value AS old_value, stored_value AS new_value,
       CASE WHEN observation_id IS NULL THEN 'inserted' WHEN value IS DISTINCT FROM stored_value THEN 'revised'
            ELSE 'unchanged' END AS action
FROM winners LEFT JOIN observations USING (entity_id, series_id, obs_date)
WHERE NOT overflows"""
