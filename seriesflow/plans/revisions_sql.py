"""DuckDB reference SQL for the queries in ``revisions``."""

from seriesflow.plans.shared_sql import (
    WATERMARKS_CTE,
    LATEST_RELEASES_CTE,
    VIEW_CTE,
    VIEW_COLUMNS,
    upserted,
    build_view_cte,
)

MISSED_REVISIONS = f"""
WITH {LATEST_RELEASES_CTE}, {WATERMARKS_CTE}
SELECT entity_id, series_id, obs_date,
       CASE WHEN observation_id IS NULL THEN 'backfill' WHEN observations.value IS NULL THEN 'filled'
            WHEN released.value IS NULL THEN 'withdrawn' ELSE 'revised' END AS kind,
       observations.value AS stored_value, released.value AS released_value, released_at
FROM released JOIN marks USING (entity_id, series_id)
LEFT JOIN observations USING (entity_id, series_id, obs_date)
WHERE obs_date <= last_date
  AND (observation_id IS NULL OR (released_at > updated_at AND stored_value IS DISTINCT FROM released_value))"""

REVISION_HISTORY = """
WITH effective AS (
    SELECT DISTINCT ON (entity_id, series_id, obs_date, released_at) *
    FROM observation_releases ORDER BY release_id DESC),
openings AS (
    SELECT * FROM effective
    WINDOW releases AS (PARTITION BY entity_id, series_id, obs_date ORDER BY released_at)
    QUALIFY row_number() OVER releases = 1 OR value IS DISTINCT FROM lag(value) OVER releases)
SELECT entity_id, series_id, obs_date, (row_number() OVER versions)::INT AS version_no, value,
       released_at AS valid_from, lead(released_at) OVER versions AS valid_to
FROM openings
WINDOW versions AS (PARTITION BY entity_id, series_id, obs_date ORDER BY released_at)"""

REVISION_STATS = """
SELECT series_id, count(*) AS key_count, sum(releases)::BIGINT AS release_count,
       count(*) FILTER (revision != 0) AS revised_count, sum(revision)::DECIMAL(23,4) AS net_revision,
       max(abs(revision)) AS max_abs_revision, (max(delay) FILTER (revision != 0))::INT AS max_delay_days
FROM (
    SELECT series_id, count(DISTINCT release_id) AS releases, max(released_at)::DATE - obs_date AS delay,
           last(value ORDER BY released_at, release_id) - first(value ORDER BY released_at, release_id) AS revision
    FROM observation_releases WHERE value IS NOT NULL GROUP BY entity_id, series_id, obs_date)
GROUP BY series_id"""

REQUEST_VALUES_AS_OF = """
WITH known AS (
    SELECT DISTINCT ON (request_id, series_id, obs_date) request_id, series_id, obs_date, value, release_id
    FROM dashboard_requests JOIN observation_releases USING (entity_id)
    WHERE released_at <= requested_at AND series_id IN ('FEDFUNDS', 'CPIAUCSL', 'UNRATE')
    ORDER BY released_at DESC, release_id DESC)
SELECT DISTINCT ON (request_id, series_id) request_id, series_id, obs_date, value, release_id
FROM (SELECT request_id, unnest(['FEDFUNDS', 'CPIAUCSL', 'UNRATE']) AS series_id FROM dashboard_requests)
LEFT JOIN (SELECT * FROM known WHERE value IS NOT NULL) USING (request_id, series_id)
ORDER BY obs_date DESC"""

VIEW_REFRESH_CHANGES = f"""
WITH {VIEW_CTE}, {LATEST_RELEASES_CTE}, {upserted("released")}, {build_view_cte("upserted", "refreshed")}
SELECT changed.*, if(indicators.obs_date IS NULL, 'inserted', 'updated') AS change_type
FROM (SELECT {VIEW_COLUMNS} FROM refreshed EXCEPT SELECT {VIEW_COLUMNS} FROM indicators) changed
LEFT JOIN indicators USING (entity_id, obs_date)"""
