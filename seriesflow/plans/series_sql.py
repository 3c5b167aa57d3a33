"""DuckDB reference SQL for the fixed-schema queries in ``series``."""

from seriesflow.plans.shared_sql import (
    SNAPSHOT_CTE,
    VIEW_CTE,
    VIEW_COLUMNS,
    mean,
    percent_change,
)

INDICATOR_VIEW = f"WITH {VIEW_CTE} SELECT {VIEW_COLUMNS} FROM indicators"

SNAPSHOT_PREVIEW = f"""
WITH {SNAPSHOT_CTE}
SELECT entity_id, (row_number() OVER (PARTITION BY entity_id ORDER BY obs_date))::INT AS preview_pos,
       * EXCLUDE (entity_id)
FROM (SELECT * FROM snapshot QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY obs_date DESC) <= 5)"""

PIVOT_ALL_SERIES = """
SELECT entity_id, obs_date, count(*)::INT AS series_count, list(series_id ORDER BY series_id) AS series_ids,
       list(value ORDER BY series_id) AS series_values
FROM observations GROUP BY entity_id, obs_date"""

YOY_CALENDAR = f"""
SELECT fact.entity_id, fact.series_id, fact.obs_date, fact.value, earlier.value AS base_value,
       {percent_change("fact.value", "earlier.value")} AS yoy
FROM observations fact
LEFT JOIN observations earlier
    ON earlier.entity_id = fact.entity_id AND earlier.series_id = fact.series_id
   AND earlier.obs_date = (fact.obs_date - INTERVAL 1 YEAR)::DATE"""

MONTHLY_RESAMPLE = f"""
SELECT entity_id, series_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS row_count,
       count(value) AS value_count, {mean("sum(value)", "count(value)")} AS mean_value,
       arg_max(value, obs_date) AS closing_value
FROM observations GROUP BY entity_id, series_id, month_start"""

MONTHLY_GAP_FILL = f"""
WITH observed AS (
    SELECT DISTINCT ON (entity_id, series_id, month_start)
           entity_id, series_id, date_trunc('month', obs_date)::DATE AS month_start, value
    FROM observations WHERE value IS NOT NULL ORDER BY obs_date DESC, value DESC),
calendar AS (
    SELECT entity_id, series_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM observed GROUP BY entity_id, series_id),
framed AS (
    SELECT c.*, a.value AS earlier, b.value AS later, date_diff('month', a.month_start, c.month_start) AS step,
           date_diff('month', a.month_start, b.month_start) AS span
    FROM calendar c
    ASOF JOIN observed a ON c.entity_id = a.entity_id AND c.series_id = a.series_id AND c.month_start >= a.month_start
    ASOF JOIN observed b ON c.entity_id = b.entity_id AND c.series_id = b.series_id AND c.month_start <= b.month_start)
SELECT entity_id, series_id, month_start,
       if(span = 0 OR series_id = 'USREC', earlier,
          {mean("earlier * span + (later - earlier) * step", "span")}) AS value,
       CASE WHEN span = 0 THEN 'observed' WHEN series_id = 'USREC' THEN 'carried' ELSE 'interpolated' END AS origin,
       greatest(span - 1, 0)::INT AS gap_months
FROM framed"""

ROLLING_YEAR_STATS = f"""
SELECT entity_id, series_id, obs_date, value_count, {mean("total", "value_count")} AS mean_value,
       low_value, high_value
FROM (
    SELECT *, count(value) OVER past_year AS value_count, sum(value) OVER past_year AS total,
           min(value) OVER past_year AS low_value, max(value) OVER past_year AS high_value
    FROM observations
    WINDOW past_year AS (PARTITION BY entity_id, series_id ORDER BY obs_date RANGE INTERVAL 364 DAYS PRECEDING))"""

EXPONENTIAL_SMOOTHING = """
SELECT entity_id, series_id, obs_date, value,
       list_reduce(list(value::DOUBLE) FILTER (value IS NOT NULL) OVER so_far,
                   lambda level, latest: 0.3 * latest + 0.7 * level) AS smoothed
FROM observations
WINDOW so_far AS (PARTITION BY entity_id, series_id ORDER BY obs_date)"""
