"""DuckDB reference SQL for the queries in ``validation``."""

from seriesflow.plans.shared_sql import OUT_OF_RANGE, STAGED_CTE

_BATCH_STATS_CTE = f"""{STAGED_CTE},
batches AS (
    SELECT entity_id, series_id, count(staged_id) AS row_count, count(staged_id) - count(value) AS null_count,
           coalesce(null_count / nullif(row_count, 0), 0) AS null_share,
           row_count - count(DISTINCT [obs_date]) FILTER (staged_id IS NOT NULL) AS duplicate_count,
           count(*) FILTER ({OUT_OF_RANGE}) AS range_count, coalesce(max(min_rows), 1) AS expected_rows
    FROM (SELECT entity_id, series_id FROM staged UNION SELECT entity_id, series_id FROM series_catalog)
    LEFT JOIN staged USING (entity_id, series_id)
    LEFT JOIN quality_rules USING (series_id)
    GROUP BY entity_id, series_id)"""

VALIDATE_FULL = f"""
WITH {_BATCH_STATS_CTE}
SELECT entity_id, series_id,
       unnest(['null_share', 'duplicates', 'range', 'row_count', 'numeric_type']) AS check_name,
       unnest([null_share, duplicate_count, range_count, row_count, 1]::DOUBLE[]) AS observed,
       unnest([0.05, 0, 0, expected_rows, 1]::DOUBLE[]) AS threshold,
       unnest([null_share <= 0.05, duplicate_count = 0, range_count = 0, row_count >= expected_rows, true]) AS passed,
       unnest([true, true, true, false, true]) AS affects_verdict,
       null_share <= 0.05 AND duplicate_count = 0 AND range_count = 0 AS verdict
FROM batches"""

VALIDATE_BASIC = f"""
WITH {_BATCH_STATS_CTE}
SELECT entity_id, series_id, row_count, null_count, null_share, duplicate_count,
       row_count > 0 AND 20 * null_count <= row_count AND duplicate_count = 0 AS passed
FROM batches"""

QUALITY_GATE = f"""
WITH {_BATCH_STATS_CTE}
SELECT staged_id, entity_id, series_id, obs_date, value
FROM staged JOIN batches USING (entity_id, series_id)
WHERE 20 * null_count <= row_count AND duplicate_count = 0"""

DUPLICATE_ROWS = f"""
WITH {STAGED_CTE}
SELECT staged_id, entity_id, series_id, obs_date, row_number() OVER copies AS occurrence,
       first_value(staged_id) OVER copies AS first_staged_id,
       value IS DISTINCT FROM first_value(value) OVER copies AS conflicts
FROM staged
WINDOW copies AS (PARTITION BY entity_id, series_id, obs_date ORDER BY staged_id)
QUALIFY occurrence > 1"""

RANGE_VIOLATIONS = f"""
WITH {STAGED_CTE}
SELECT entity_id, series_id, lo, hi, count(*) AS violation_count, list(value ORDER BY staged_id)[:3] AS samples
FROM staged JOIN quality_rules USING (series_id)
WHERE {OUT_OF_RANGE}
GROUP BY entity_id, series_id, lo, hi"""

CONSTRAINT_VIOLATIONS = f"""
WITH {STAGED_CTE}
SELECT staged_id, violation, entity_id, series_id
FROM (
    SELECT *, unnest(['null_date', 'duplicate_key', 'unknown_series', 'id_too_long', 'value_overflow']) AS violation,
           unnest([obs_date IS NULL, copies > 1, NOT known, length(series_id) > 20, overflows]) AS broken
    FROM (SELECT *, count(obs_date) OVER (PARTITION BY entity_id, series_id, obs_date) AS copies,
                 series_id IN (SELECT series_id FROM dim_series) AS known
          FROM staged))
WHERE broken"""

LOAD_SUMMARY = f"""
WITH {STAGED_CTE},
batches AS (
    SELECT series_id, count(*) AS received, count(obs_date) AS cleaned,
           series_id IN (SELECT series_id FROM dim_series) AND count(DISTINCT obs_date) = count(obs_date)
               AND NOT bool_or(overflows AND obs_date IS NOT NULL) AS accepted
    FROM staged GROUP BY entity_id, series_id)
SELECT if(grouping(series_id) = 1, 'total', 'series') AS scope, coalesce(series_id, '*') AS series_id,
       count(received) AS batches, coalesce(sum(received), 0)::BIGINT AS rows_received,
       coalesce(sum(cleaned), 0)::BIGINT AS rows_cleaned,
       coalesce(sum(cleaned) FILTER (accepted), 0)::BIGINT AS rows_upserted
FROM (SELECT * FROM batches UNION ALL BY NAME SELECT series_id FROM series_catalog)
GROUP BY ROLLUP (series_id)"""
