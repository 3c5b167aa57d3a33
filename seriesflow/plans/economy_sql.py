"""DuckDB reference SQL for the ``economy`` queries that have a closed-form solution."""

from seriesflow.plans.shared_sql import (
    TRADEOFF_POINTS_CTE,
    VIEW_CTE,
    build_recessions_cte,
)

TARGET_SCORECARD = f"""
WITH {TRADEOFF_POINTS_CTE}
SELECT entity_id, decade, count(*) AS row_count,
       count(*) FILTER (cpi_yoy <= 2 AND unemployment <= 4) AS both_met,
       count(*) FILTER (cpi_yoy <= 2 AND unemployment > 4) AS only_inflation_met,
       count(*) FILTER (cpi_yoy > 2 AND unemployment <= 4) AS only_jobs_met,
       count(*) FILTER (cpi_yoy > 2 AND unemployment > 4) AS neither_met,
       max(cpi_yoy) AS worst_inflation, max(unemployment) AS worst_unemployment
FROM placed GROUP BY entity_id, decade"""

STAGFLATION_SPELLS = f"""
WITH {TRADEOFF_POINTS_CTE},
ended AS (
    SELECT *, min(obs_date) FILTER (cpi_yoy <= 2 OR unemployment <= 4)
                  OVER (PARTITION BY entity_id ORDER BY obs_date DESC) AS relief_date
    FROM placed)
SELECT entity_id, min(obs_date) AS start_date, max(obs_date) AS last_date, count(*) AS row_count,
       max(cpi_yoy) AS peak_inflation, max(unemployment) AS peak_unemployment, relief_date IS NULL AS is_open
FROM ended WHERE cpi_yoy > 2 AND unemployment > 4
GROUP BY entity_id, relief_date HAVING count(*) >= 12"""

RECESSION_IMPACT = f"""
WITH {VIEW_CTE}, {build_recessions_cte("indicators")}
SELECT entity_id, start_date, end_date, max(unemployment) AS peak_unemployment,
       first(obs_date ORDER BY unemployment DESC, obs_date) FILTER (unemployment IS NOT NULL) AS peak_date,
       max(unemployment) - arg_min(unemployment, obs_date) AS unemployment_rise,
       arg_min(fed_funds_rate, obs_date) - min(fed_funds_rate) AS rate_cut
FROM recessions JOIN indicators USING (entity_id)
WHERE obs_date BETWEEN start_date AND end_date
GROUP BY entity_id, start_date, end_date"""

RECESSION_BREADTH = """
WITH reports AS (
    SELECT DISTINCT ON (entity_id, month_start)
           entity_id, date_trunc('month', obs_date)::DATE AS month_start, value >= 0.5 AND value < 1.5 AS flagged
    FROM observations WHERE series_id = 'USREC' AND value IS NOT NULL ORDER BY obs_date DESC)
SELECT reports.month_start, count(*) AS reporting, count(*) FILTER (reports.flagged) AS in_recession,
       in_recession / reporting AS recession_share,
       count(*) FILTER (reports.flagged AND NOT earlier.flagged) AS entered
FROM reports
LEFT JOIN reports earlier
    ON earlier.entity_id = reports.entity_id AND earlier.month_start + INTERVAL 1 MONTH = reports.month_start
GROUP BY reports.month_start"""

RATE_CYCLES = """
WITH steps AS (
    SELECT entity_id, obs_date, value - lag(value) OVER (PARTITION BY entity_id ORDER BY obs_date) AS step
    FROM observations WHERE series_id = 'FEDFUNDS' AND value IS NOT NULL QUALIFY step != 0),
cycles AS (
    SELECT entity_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
           if(step > 0, 'raise', 'cut') AS direction, count(*) AS moves, sum(step)::DECIMAL(13,4) AS rate_change
    FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY obs_date)
                    - row_number() OVER (PARTITION BY entity_id, step > 0 ORDER BY obs_date) AS island
          FROM steps)
    GROUP BY entity_id, direction, island),
jobs AS (SELECT * FROM observations WHERE series_id = 'UNRATE')
SELECT cycles.*, later.value - at_end.value AS unemployment_change
FROM cycles
LEFT JOIN jobs at_end ON at_end.entity_id = cycles.entity_id AND at_end.obs_date = end_date
LEFT JOIN jobs later ON later.entity_id = cycles.entity_id AND later.obs_date = (end_date + INTERVAL 1 YEAR)::DATE"""

RATE_LEAD_CORRELATION = """
WITH changes AS (
    SELECT entity_id, series_id, later.obs_date, (later.value - earlier.value)::DOUBLE AS change
    FROM observations later JOIN observations earlier USING (entity_id, series_id)
    WHERE series_id IN ('FEDFUNDS', 'UNRATE') AND day(later.obs_date) = 1
      AND earlier.obs_date = (later.obs_date - INTERVAL 1 YEAR)::DATE AND change IS NOT NULL)
SELECT entity_id, lead_months, count(*) AS pair_count,
       CASE WHEN count(*) >= 3 AND count(DISTINCT rates.change) > 1 AND count(DISTINCT jobs.change) > 1
            THEN corr(rates.change, jobs.change) END AS correlation
FROM (SELECT *, unnest([0, 6, 12, 18, 24]) AS lead_months FROM changes WHERE series_id = 'FEDFUNDS') rates
JOIN (SELECT * FROM changes WHERE series_id = 'UNRATE') jobs USING (entity_id)
WHERE jobs.obs_date = (rates.obs_date + to_months(lead_months))::DATE
GROUP BY entity_id, lead_months"""

INFLATION_RANKING = f"""
WITH {VIEW_CTE}
SELECT obs_date,
       (row_number() OVER (PARTITION BY obs_date ORDER BY cpi_yoy DESC, entity_id))::INT AS inflation_rank,
       entity_id, cpi_yoy, count(*) OVER (PARTITION BY obs_date) AS entities_ranked
FROM indicators WHERE cpi_yoy IS NOT NULL QUALIFY inflation_rank <= 10"""

TRADEOFF_FIT = f"""
WITH {TRADEOFF_POINTS_CTE}
SELECT entity_id, decade, points, if(determined, intercept, NULL) AS intercept,
       if(determined, slope, NULL) AS slope, if(determined AND explainable, r_squared, NULL) AS r_squared
FROM (
    SELECT entity_id, decade, count(*) AS points, count(*) >= 3 AND count(DISTINCT unemployment) > 1 AS determined,
           count(DISTINCT cpi_yoy) > 1 AS explainable, regr_intercept(cpi_yoy, unemployment) AS intercept,
           regr_slope(cpi_yoy, unemployment) AS slope, regr_r2(cpi_yoy, unemployment) AS r_squared
    FROM placed GROUP BY entity_id, decade)"""

POLICY_RULE_FIT = f"""
WITH {TRADEOFF_POINTS_CTE},
slopes AS (
    SELECT entity_id, count(*) AS points, avg(r) AS mean_r, avg(p) AS mean_p, avg(u) AS mean_u,
           arg_max(p, obs_date) AS last_p, arg_max(u, obs_date) AS last_u,
           CASE WHEN count(*) >= 24 AND count(DISTINCT p) > 1 AND count(DISTINCT u) > 1 AND regr_r2(p, u) <= 0.9999
                THEN 1 - regr_r2(p, u) END AS independence,
           (regr_slope(r, p) - regr_slope(r, u) * regr_slope(u, p)) / independence AS inflation_weight,
           (regr_slope(r, u) - regr_slope(r, p) * regr_slope(p, u)) / independence AS unemployment_weight
    FROM (SELECT entity_id, obs_date, fed_funds_rate::DOUBLE AS r, (cpi_yoy - 2)::DOUBLE AS p,
                 (unemployment - 4)::DOUBLE AS u
          FROM placed WHERE fed_funds_rate IS NOT NULL)
    GROUP BY entity_id)
SELECT entity_id, points, mean_r - inflation_weight * mean_p - unemployment_weight * mean_u AS neutral_rate,
       inflation_weight, unemployment_weight,
       neutral_rate + inflation_weight * last_p + unemployment_weight * last_u AS implied_rate
FROM slopes"""
