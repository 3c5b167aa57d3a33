"""DuckDB reference SQL for the ``dashboard`` queries."""

from seriesflow.plans.exchange_sql import SNAPSHOT_CSV_SCAN
from seriesflow.plans.shared_sql import (
    TRADEOFF_POINTS_CTE,
    VIEW_CTE,
    mean,
    build_recessions_cte,
    units,
)

_LATEST_VALUE_COLUMNS = """arg_max(fed_funds_rate, obs_date) AS latest_rate, arg_max(cpi_yoy, obs_date) AS latest_inflation,
    arg_max(unemployment, obs_date) AS latest_unemployment"""

_YEAR_RANGE_FILTER = "year(obs_date) >= coalesce(year_from, 1970) AND (year_to IS NULL OR year(obs_date) <= year_to)"

DASHBOARD_REFRESH = f"""
WITH {VIEW_CTE}, {build_recessions_cte("(FROM indicators WHERE decade >= 1970)")}
SELECT entity_id, {_LATEST_VALUE_COLUMNS}, max(obs_date) AS latest_date, count(*) FILTER (decade >= 1970) AS chart_rows,
       (SELECT count(*) FROM recessions WHERE recessions.entity_id = indicators.entity_id) AS recession_bands,
       count(fed_funds_rate + cpi_yoy + unemployment) FILTER (decade >= 1970) AS scatter_points,
       max(obs_date) FILTER (decade >= 1970 AND cpi_yoy + unemployment IS NOT NULL) AS now_date
FROM indicators GROUP BY entity_id"""

DASHBOARD_SOURCE_FALLBACK = f"""
SELECT entity_id, 'snapshot' AS source, count(*) AS line_count, max(obs_date) AS latest_date,
       arg_max(fed_funds_rate, (obs_date, fed_funds_rate)) AS latest_rate,
       arg_max(cpi_yoy, (obs_date, cpi_yoy)) AS latest_inflation,
       arg_max(unemployment, (obs_date, unemployment)) AS latest_unemployment
FROM ({SNAPSHOT_CSV_SCAN}) GROUP BY entity_id"""

KPI_SUMMARY = f"""
WITH {VIEW_CTE}
SELECT entity_id, {_LATEST_VALUE_COLUMNS},
       printf('%.2f%%', latest_rate::DOUBLE) AS rate_label,
       printf('%.2f%%', latest_inflation::DOUBLE) AS inflation_label,
       printf('%.1f%%', latest_unemployment::DOUBLE) AS unemployment_label,
       strftime(max(obs_date), '%B %Y') AS last_updated,
       2::DOUBLE AS inflation_target, 4::DOUBLE AS unemployment_target
FROM indicators GROUP BY entity_id"""

KPI_HISTORY = f"""
WITH {VIEW_CTE}
SELECT entity_id, obs_date,
       arg_max(fed_funds_rate, obs_date) OVER so_far AS latest_rate,
       max(obs_date) FILTER (fed_funds_rate IS NOT NULL) OVER so_far AS rate_date,
       arg_max(cpi_yoy, obs_date) OVER so_far AS latest_inflation,
       max(obs_date) FILTER (cpi_yoy IS NOT NULL) OVER so_far AS inflation_date,
       arg_max(unemployment, obs_date) OVER so_far AS latest_unemployment,
       max(obs_date) FILTER (unemployment IS NOT NULL) OVER so_far AS unemployment_date
FROM indicators
WINDOW so_far AS (PARTITION BY entity_id ORDER BY obs_date)"""

SLIDER_EXTENT = """
SELECT entity_id, max(obs_date) AS latest_date, year(min(obs_date))::INT AS first_year,
       year(max(obs_date))::INT AS last_year, 1970 AS default_from,
       generate_series(1954, year(max(obs_date)), 10)::INT[] AS decade_marks
FROM observations GROUP BY entity_id"""

TIME_SERIES_DATASET = f"""
WITH {VIEW_CTE}
SELECT entity_id, obs_date, unnest(['fed_funds_rate', 'cpi_yoy', 'unemployment']) AS measure,
       unnest([fed_funds_rate, cpi_yoy, unemployment]::DECIMAL(22,4)[]) AS value,
       unnest([NULL, 2, NULL]::DOUBLE[]) AS target,
       flagged AND bool_or(NOT flagged) OVER (PARTITION BY entity_id ORDER BY obs_date DESC) AS shaded
FROM indicators WHERE decade >= 1970"""

TRADEOFF_DATASET = f"""
WITH {TRADEOFF_POINTS_CTE}
SELECT entity_id, obs_date, 'point' AS kind, unemployment, cpi_yoy, fed_funds_rate,
       strftime(obs_date, '%b %Y') AS label,
       (fed_funds_rate - min(fed_funds_rate) OVER entity)::DOUBLE
           / nullif(max(fed_funds_rate) OVER entity - min(fed_funds_rate) OVER entity, 0)::DOUBLE AS color_position
FROM placed WHERE decade >= 1970 AND fed_funds_rate IS NOT NULL
WINDOW entity AS (PARTITION BY entity_id)
UNION ALL (
    SELECT DISTINCT ON (entity_id) entity_id, obs_date, 'now', unemployment, cpi_yoy, fed_funds_rate, 'NOW', NULL
    FROM placed WHERE decade >= 1970 ORDER BY obs_date DESC)"""

TRADEOFF_DENSITY = f"""
WITH {TRADEOFF_POINTS_CTE}
SELECT decade, floor(unemployment)::BIGINT AS unemployment_bin, floor(cpi_yoy)::BIGINT AS inflation_bin,
       count(*) AS points, count(DISTINCT entity_id) AS entities,
       {mean("sum(fed_funds_rate)", "count(*)")} AS mean_rate
FROM placed WHERE fed_funds_rate IS NOT NULL
GROUP BY decade, unemployment_bin, inflation_bin"""

SIMILAR_MONTHS = f"""
WITH {TRADEOFF_POINTS_CTE},
latest AS (SELECT DISTINCT ON (entity_id) * FROM placed ORDER BY obs_date DESC),
candidates AS (
    SELECT placed.*, latest.obs_date AS now_date, {units("placed.unemployment - latest.unemployment")} AS dx,
           {units("placed.cpi_yoy - latest.cpi_yoy")} AS dy, dx * dx + dy * dy AS squared
    FROM placed JOIN latest USING (entity_id) WHERE placed.obs_date <= latest.obs_date - 365)
SELECT entity_id,
       (row_number() OVER (PARTITION BY entity_id ORDER BY squared, obs_date DESC))::INT AS closeness_rank,
       now_date, obs_date, unemployment, cpi_yoy, sqrt(squared / 1e8) AS distance
FROM candidates QUALIFY closeness_rank <= 5"""

RECESSION_INTERVALS = f"""WITH {VIEW_CTE}, {build_recessions_cte("indicators")} SELECT * FROM recessions"""

OPEN_RECESSIONS = f"""
WITH {VIEW_CTE}
SELECT entity_id, min(obs_date) AS start_date, max(obs_date) AS last_date, count(*) AS flagged_rows,
       arg_max(unemployment, obs_date) - arg_min(unemployment, obs_date) AS unemployment_change
FROM (FROM indicators QUALIFY bool_and(flagged) OVER (PARTITION BY entity_id ORDER BY obs_date DESC))
GROUP BY entity_id"""

REQUEST_RECESSION_BANDS = f"""
WITH {VIEW_CTE},
selected AS (SELECT * FROM dashboard_requests JOIN indicators USING (entity_id) WHERE {_YEAR_RANGE_FILTER}),
{build_recessions_cte("selected", owner="request_id, entity_id")}
SELECT request_id, entity_id, start_date, end_date FROM recessions"""

REQUEST_TRADEOFF_SUMMARY = f"""
WITH {TRADEOFF_POINTS_CTE}
SELECT request_id, requests.entity_id, count(fed_funds_rate) AS points, min(fed_funds_rate) AS rate_low,
       max(fed_funds_rate) AS rate_high, max(obs_date) AS now_date,
       arg_max(unemployment, obs_date) AS now_unemployment, arg_max(cpi_yoy, obs_date) AS now_cpi_yoy
FROM dashboard_requests requests
LEFT JOIN placed ON placed.entity_id = requests.entity_id AND {_YEAR_RANGE_FILTER}
GROUP BY request_id, requests.entity_id"""
