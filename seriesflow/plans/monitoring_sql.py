"""DuckDB reference SQL for the exact (non-approximate) queries in ``monitoring``."""

from seriesflow.plans.shared_sql import (
    OUT_OF_RANGE,
    IS_VALID_CATALOG_ENTRY,
    VIEW_CTE,
    float_change_basis_points,
    mean,
    percent_change,
)

CALENDAR_GAPS = """
WITH covered AS (
    SELECT DISTINCT entity_id, series_id, date_trunc('month', obs_date) AS month_start
    FROM observations JOIN dim_series USING (series_id)
    WHERE value IS NOT NULL AND lower(trim(frequency, ' ')) = 'monthly'),
gaps AS (
    SELECT entity_id, series_id, (month_start + INTERVAL 1 MONTH)::DATE AS gap_start,
           (lead(month_start) OVER pair - INTERVAL 1 MONTH)::DATE AS gap_end
    FROM covered
    WINDOW pair AS (PARTITION BY entity_id, series_id ORDER BY month_start)
    QUALIFY gap_end >= gap_start)
SELECT *, (date_diff('month', gap_start, gap_end) + 1)::INT AS months,
       (SELECT count(*) FROM observations stored
        WHERE stored.entity_id = gaps.entity_id AND stored.series_id = gaps.series_id
          AND obs_date BETWEEN gap_start AND last_day(gap_end)) AS null_rows
FROM gaps"""

SERIES_FRESHNESS = """
SELECT entity_id, series_id, max(obs_date) AS last_date, last_value_date, max(updated_at) AS last_updated_at,
       date_diff('month', last_value_date, (SELECT max(obs_date) FROM observations))::INT AS months_behind,
       count(obs_date) FILTER (last_value_date IS NULL OR obs_date > last_value_date) AS trailing_nulls
FROM (SELECT DISTINCT entity_id, series_id FROM series_catalog)
LEFT JOIN (
    SELECT *, max(obs_date) FILTER (value IS NOT NULL) OVER (PARTITION BY entity_id, series_id) AS last_value_date
    FROM observations) USING (entity_id, series_id)
GROUP BY entity_id, series_id, last_value_date"""

SERIES_PROFILE = f"""
SELECT series_id, series_name, count(DISTINCT entity_id) AS entities, count(obs_date) AS row_count,
       count(obs_date) - count(value) AS null_count, min(obs_date) AS first_date, max(obs_date) AS last_date,
       min(value) AS min_value, max(value) AS max_value, {mean("sum(value)", "count(value)")} AS mean_value
FROM dim_series LEFT JOIN observations USING (series_id)
GROUP BY series_id, series_name"""

CATALOG_DRIFT = f"""
WITH findings AS (
    (SELECT series_id, 'not_added' AS finding FROM series_catalog ANTI JOIN dim_series USING (series_id))
    UNION (SELECT series_id, 'retired' FROM dim_series ANTI JOIN series_catalog USING (series_id))
    UNION (SELECT series_id, 'orphaned' FROM observations ANTI JOIN dim_series USING (series_id))
    UNION (
        SELECT series_id, 'outdated'
        FROM dim_series stored JOIN (FROM series_catalog WHERE {IS_VALID_CATALOG_ENTRY}) listed USING (series_id)
        GROUP BY series_id
        HAVING bool_and([stored.series_name, stored.description, stored.units, stored.frequency]
            IS DISTINCT FROM [listed.series_name, listed.description, listed.units, listed.frequency])))
SELECT *, (SELECT count(*) FROM series_catalog WHERE series_id = findings.series_id) AS catalog_entries,
       (SELECT count(*) FROM observations WHERE series_id = findings.series_id) AS stored_rows
FROM findings"""

STORED_HISTORY_CHECKS = f"""
WITH histories AS (
    SELECT entity_id, series_id, (count(*) - count(value)) / count(*) AS null_share,
           count(*) - count(DISTINCT obs_date) AS duplicates, count(*) FILTER ({OUT_OF_RANGE}) AS outside
    FROM observations LEFT JOIN quality_rules USING (series_id) GROUP BY entity_id, series_id)
SELECT * FROM (
    SELECT entity_id, series_id, unnest(['null_share', 'duplicates', 'range']) AS check_name,
           unnest([null_share, duplicates, outside]::DOUBLE[]) AS observed, unnest([0.05, 0, 0]::DOUBLE[]) AS threshold
    FROM histories)
WHERE observed > threshold"""

SPIKE_OUTLIERS = """
WITH steps AS (
    SELECT entity_id, series_id, obs_date, value,
           value - lag(value) OVER (PARTITION BY entity_id, series_id ORDER BY obs_date) AS step
    FROM observations WHERE value IS NOT NULL),
typical AS (
    SELECT entity_id, series_id, list_sort(list(abs(step)))[(count(*) + 1) // 2] AS typical_step
    FROM steps WHERE step IS NOT NULL GROUP BY entity_id, series_id)
SELECT * FROM steps JOIN typical USING (entity_id, series_id)
WHERE typical_step > 0 AND abs(step) > 10 * typical_step"""

YOY_LAG_AUDIT = f"""
WITH {VIEW_CTE}
SELECT shown.entity_id, shown.obs_date, shown.base_date AS row_base_date, shown.cpi_yoy AS row_yoy,
       {percent_change("shown.cpi_index", "earlier.cpi_index")} AS calendar_yoy
FROM indicators shown
LEFT JOIN indicators earlier
    ON earlier.entity_id = shown.entity_id AND earlier.obs_date = (shown.obs_date - INTERVAL 1 YEAR)::DATE
WHERE row_yoy IS DISTINCT FROM calendar_yoy"""

VIEW_SNAPSHOT_RECONCILE = f"""
WITH {VIEW_CTE}
SELECT entity_id, count(*) AS view_rows, count(cpi_yoy) AS compared_rows,
       count(*) FILTER (differs) AS differing_rows, min(obs_date) FILTER (differs) AS first_differing_date
FROM (SELECT *, (cpi_yoy * 100)::HUGEINT != {float_change_basis_points("cpi_index", "base")}::HUGEINT AS differs
      FROM indicators)
GROUP BY entity_id"""
