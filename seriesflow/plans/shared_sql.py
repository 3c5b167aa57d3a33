"""DuckDB SQL fragments shared by the ``*_sql`` modules.

DuckDB divides decimals as doubles, so exact results are computed with integers scaled by 10,000.
"""


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Build SQL for integer division that rounds half away from zero and yields null for a zero divisor."""
    magnitude = (
        f"(2 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({magnitude}))"


def units(value: str) -> str:
    return f"CAST(({value}) * 10000 AS HUGEINT)"


def percent_change(value: str, base: str) -> str:
    basis_points = rounded_quotient(
        f"10000 * ({units(value)} - {units(base)})", units(base)
    )
    return f"CAST(CAST({basis_points} AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2))"


def float_change_basis_points(value: str, base: str) -> str:
    return f"round_even((({value})::DOUBLE / nullif(({base})::DOUBLE, 0) - 1) * 100 * 100, 0)"


def mean(total: str, count: str) -> str:
    return f"CAST(CAST({rounded_quotient(units(total), count)} AS DECIMAL(20,0)) * 0.0001 AS DECIMAL(12,4))"


def numeric_text_or_null(expr: str) -> str:
    """Build SQL that trims a numeric string and yields null for non-numeric input."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN trim({expr}) END"


def try_cast_finite_double(expr: str) -> str:
    return f"CASE WHEN isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def nan_to_null_sql(expr: str) -> str:
    """Build SQL that replaces NaN with null.

    Uses a string comparison because DuckDB infers from Parquet statistics that a file contains no NaN.
    """
    return f"CASE WHEN {expr}::VARCHAR NOT LIKE '%nan' THEN {expr} END"


def stored(expr: str) -> str:
    """Build SQL that rounds a numeric string to the stored decimal type and yields null on overflow."""
    return f"TRY_CAST(TRY_CAST({expr} AS DECIMAL(38,4)) AS DECIMAL(12,4))"


def try_cast_date(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' THEN TRY_CAST({expr} AS DATE) END"


def build_view_cte(fact_table: str, cte_name: str = "indicators") -> str:
    """Build the indicator view CTE: the output columns plus the CPI, its lagged base and the raw recession flag."""
    return f"""
{cte_name} AS (
    SELECT *, {percent_change("cpi_index", "base")} AS cpi_yoy,
           TRY_CAST(round(flag) AS SMALLINT) AS is_recession,
           coalesce(flag >= 0.5 AND flag < 1.5, false) AS flagged,
           (year(obs_date) // 10 * 10)::INT AS decade
    FROM (
        SELECT *, lag(cpi_index, 12) OVER timeline AS base, lag(obs_date, 12) OVER timeline AS base_date
        FROM (
            SELECT entity_id, obs_date,
                   max(value) FILTER (series_id = 'CPIAUCSL') AS cpi_index,
                   max(value) FILTER (series_id = 'FEDFUNDS') AS fed_funds_rate,
                   max(value) FILTER (series_id = 'UNRATE') AS unemployment,
                   max(value) FILTER (series_id = 'USREC') AS flag
            FROM {fact_table} GROUP BY entity_id, obs_date)
        WINDOW timeline AS (PARTITION BY entity_id ORDER BY obs_date)))"""


VIEW_CTE = build_view_cte("observations")
VIEW_COLUMNS = (
    "entity_id, obs_date, fed_funds_rate, cpi_yoy, unemployment, is_recession"
)

TRADEOFF_POINTS_CTE = f"""{VIEW_CTE},
placed AS (SELECT * FROM indicators WHERE unemployment IS NOT NULL AND cpi_yoy IS NOT NULL)"""

SNAPSHOT_CTE = f"""{VIEW_CTE},
snapshot AS (
    SELECT entity_id, obs_date, cpi_index::DOUBLE AS cpi_index, fed_funds_rate::DOUBLE AS fed_funds_rate,
           unemployment::DOUBLE AS unemployment, flag::DOUBLE AS is_recession,
           {float_change_basis_points("cpi_index", "base")}::HUGEINT::DOUBLE / 100 AS cpi_yoy
    FROM indicators)"""


def build_recessions_cte(source_table: str, owner: str = "entity_id") -> str:
    """Build a CTE of completed recessions by grouping flagged rows on their next unflagged date."""
    return f"""
recessions AS (
    SELECT {owner}, min(obs_date) AS start_date, end_date, count(*) AS flagged_rows
    FROM (SELECT *, min(obs_date) FILTER (NOT flagged)
                        OVER (PARTITION BY {owner} ORDER BY obs_date DESC) AS end_date
          FROM {source_table})
    WHERE flagged AND end_date IS NOT NULL
    GROUP BY {owner}, end_date)"""


WATERMARKS_CTE = """
marks AS (SELECT entity_id, series_id, max(obs_date) AS last_date FROM observations GROUP BY ALL)"""

IS_VALID_CATALOG_ENTRY = """series_name IS NOT NULL AND length(series_id) <= 20 AND length(series_name) <= 100
    AND coalesce(length(units), 0) <= 50 AND coalesce(length(frequency), 0) <= 20"""

LISTED = f"""
listed AS (
    SELECT entity_id, series_id, min(entry_id) FILTER ({IS_VALID_CATALOG_ENTRY}) AS entry_id
    FROM series_catalog GROUP BY ALL)"""

STAGED_CTE = f"""
staged AS (
    SELECT *, {stored("value::VARCHAR")} AS stored_value, value IS NOT NULL AND stored_value IS NULL AS overflows
    FROM (SELECT * REPLACE ({nan_to_null_sql("value")} AS value) FROM staged_observations))"""

ACCEPTED_CTE = f"""{STAGED_CTE},
accepted AS (
    SELECT entity_id, series_id, obs_date, stored_value AS value
    FROM staged
    WHERE series_id IN (SELECT series_id FROM dim_series)
    WINDOW batch AS (PARTITION BY entity_id, series_id)
    QUALIFY count(DISTINCT obs_date) OVER batch = count(*) OVER batch AND NOT bool_or(overflows) OVER batch)"""

BELOW_RANGE = f"value::DOUBLE < {nan_to_null_sql('lo')}"
OUT_OF_RANGE = f"({BELOW_RANGE} OR value::DOUBLE > {nan_to_null_sql('hi')})"

RESPONSES_CTE = """
responses AS (
    SELECT *,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN NOT list_contains(json_keys(document), 'observations') THEN 'missing_key'
                WHEN json_type(document, '$.observations') != 'ARRAY' THEN 'not_array'
                WHEN json_array_length(document, '$.observations') = 0 THEN 'empty'
                ELSE 'ok' END AS verdict,
           CASE WHEN verdict IN ('empty', 'ok')
                THEN json_array_length(document, '$.observations')::BIGINT END AS record_count
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_responses))"""

ELEMENTS_CTE = f"""{RESPONSES_CTE},
elements AS (
    SELECT response_id, pos::INT AS pos, entity_id, series_id, fetched_at,
           element ->> '$.date' AS date_text, element ->> '$.value' AS value_text
    FROM (SELECT response_id, entity_id, series_id, fetched_at, unnest(range(record_count)) AS pos,
                 unnest(json_extract(document, '$.observations[*]')) AS element
          FROM responses WHERE verdict = 'ok')),
records AS (
    SELECT *, {try_cast_date("date_text")} AS obs_date, {numeric_text_or_null("value_text")} AS digits,
           {stored("digits")} AS value, digits IS NOT NULL AND value IS NULL AS overflows
    FROM elements WHERE date_text != '')"""

VALID_RECORDS_CTE = f"""{ELEMENTS_CTE},
usable AS (
    SELECT * FROM records
    WINDOW response AS (PARTITION BY response_id)
    QUALIFY count(DISTINCT obs_date) OVER response = count(*) OVER response
        AND NOT bool_or(overflows) OVER response),
delivered AS (
    SELECT DISTINCT ON (entity_id, series_id, obs_date) entity_id, series_id, obs_date, value, response_id
    FROM usable ORDER BY fetched_at DESC, response_id DESC)"""

LATEST_RELEASES_CTE = """
released AS (
    SELECT DISTINCT ON (entity_id, series_id, obs_date) *
    FROM observation_releases ORDER BY released_at DESC, release_id DESC)"""


def upserted(source_table: str) -> str:
    """Build a CTE of the fact table after upserting the rows from ``source_table``."""
    return f"""
upserted AS (
    SELECT * FROM {source_table}
    UNION ALL BY NAME
    SELECT * FROM observations ANTI JOIN {source_table} USING (entity_id, series_id, obs_date))"""


def _fields(line: str) -> str:
    return f"""[trim(field, '"') FOR field IN regexp_extract_all({line} || ',', '("[^"]*"|[^,]*),', 1)]"""


def _csv_field_sql(column_name: str) -> str:
    return f"fields[list_position(header, '{column_name}')]"


SNAPSHOT_LINES_CTE = f"""
lines AS (
    SELECT entity_id, {try_cast_date(_csv_field_sql("obs_date"))} AS obs_date,
           {numeric_text_or_null(_csv_field_sql("cpi_index"))} AS cpi_index,
           {numeric_text_or_null(_csv_field_sql("fed_funds_rate"))} AS fed_funds_rate,
           {numeric_text_or_null(_csv_field_sql("unemployment"))} AS unemployment,
           {numeric_text_or_null(_csv_field_sql("is_recession"))} AS is_recession,
           {numeric_text_or_null(_csv_field_sql("cpi_yoy"))} AS cpi_yoy
    FROM (SELECT entity_id, header, {_fields("line")} AS fields
          FROM (SELECT entity_id, {_fields("texts[1]")} AS header, unnest(texts[2:]) AS line
                FROM (SELECT entity_id, regexp_split_to_array(content, '\\r?\\n') AS texts FROM snapshot_files)))
    WHERE obs_date IS NOT NULL)"""
