"""DuckDB reference queries used by the tests to verify the upload and CSV ingestion jobs."""

PARSED_DATE = """
    CASE WHEN regexp_full_match(date_text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
        AND NOT contains(date_text, '0000-') THEN try_cast(trim(date_text) AS DATE) END"""

PARSED_NUMBER = """
    CASE WHEN regexp_full_match({0}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"""

PARSED_ROWS = f"""
SELECT *, {PARSED_DATE} AS reading_date, {PARSED_NUMBER.format("kwh_text")} AS consumption_kwh
FROM upload_rows"""

UPLOAD_PROFILES = f"""
SELECT upload_id, count(row_no) AS row_count,
    CASE WHEN list_contains(column_names, 'meter_id') THEN count(DISTINCT meter_id) END
        AS meter_count,
    min(reading_date) AS date_min, max(reading_date) AS date_max,
    list_contains(column_names, 'generated_anomaly') AS has_generated_anomaly
FROM upload_files LEFT JOIN ({PARSED_ROWS}) USING (upload_id) GROUP BY upload_id, column_names"""

UPLOAD_PREVIEWS = f"""
SELECT upload_id, row_no, meter_id, reading_date, kwh_text FROM ({PARSED_ROWS})
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY row_no) <= 50"""

HEADER_CHECKS = """
SELECT upload_id,
    [c FOR c IN ['meter_id', 'date', 'consumption_kwh'] IF NOT list_contains(column_names, c)]
        AS missing_columns,
    [c FOR c IN column_names IF c NOT IN (
        'meter_id', 'date', 'consumption_kwh', 'region_id', 'customer_type', 'temperature_c',
        'is_holiday', 'data_source', 'generated_anomaly'
    )] AS extra_columns,
    len(missing_columns) > 0 AS is_blocked
FROM upload_files"""

VALUE_ERRORS = f"""
SELECT upload_id, count(*) AS row_count, count(*) - count(meter_id) AS null_meter_ids,
    count(*) - count(date_text) AS null_dates, count(date_text) - count(reading_date) AS bad_dates,
    count(*) - count(consumption_kwh) AS bad_numbers,
    count(*) FILTER (consumption_kwh < 0) AS negative_values,
    null_meter_ids + bad_dates + bad_numbers + negative_values > 0 AS is_blocked
FROM ({PARSED_ROWS}) GROUP BY upload_id"""

DUPLICATE_KEYS = f"""
SELECT upload_id, count(*) AS duplicate_keys, sum(len(row_nos))::BIGINT AS duplicate_rows,
    count(*) FILTER (versions > 1) AS conflicting_keys,
    list_sort(flatten(list(row_nos)))[:5] AS example_row_nos
FROM (
    SELECT upload_id, list(row_no) AS row_nos, count(DISTINCT consumption_kwh) AS versions
    FROM ({PARSED_ROWS})
    WHERE meter_id IS NOT NULL AND (date_text IS NULL OR reading_date IS NOT NULL)
    GROUP BY upload_id, meter_id, reading_date HAVING count(*) > 1
)
GROUP BY upload_id"""

METER_ISSUES = f"""
WITH cells AS (
    SELECT *, count(consumption_kwh) OVER w = 14
        AND min(consumption_kwh) OVER w = max(consumption_kwh) OVER w AS ends_flat_run
    FROM ({PARSED_ROWS}) WHERE meter_id IS NOT NULL
    WINDOW w AS (
        PARTITION BY upload_id, meter_id ORDER BY reading_date NULLS LAST, row_no ROWS 13 PRECEDING
    )
), issues AS (
    SELECT upload_id, meter_id, unnest([
        CASE WHEN count(DISTINCT reading_date) < 30 THEN 'insufficient_history' END,
        CASE WHEN 2 * count(DISTINCT reading_date) < max(reading_date) - min(reading_date) + 1
            THEN 'sparse_meters' END,
        CASE WHEN bool_or(ends_flat_run) THEN 'flatline' END
    ]) AS issue_code
    FROM cells GROUP BY upload_id, meter_id
)
SELECT upload_id, issue_code, count(*) AS meter_count,
    list_sort(list(meter_id))[:5] AS example_meters
FROM issues WHERE issue_code IS NOT NULL GROUP BY upload_id, issue_code"""

UPLOAD_VERDICTS = f"""
WITH summaries AS (
    SELECT upload_id, count(*) AS all_rows, count(DISTINCT meter_id) AS meters,
        min(reading_date) AS first_date, max(reading_date) AS last_date,
        quantile_cont(consumption_kwh, 0.5) AS p50, quantile_cont(consumption_kwh, 0.99) AS p99
    FROM ({PARSED_ROWS}) GROUP BY upload_id
), codes AS (
    SELECT upload_id, list(issue_code) AS found FROM ({METER_ISSUES}) GROUP BY upload_id
), levels AS (
    SELECT *, CASE
        WHEN is_blocked THEN 0
        WHEN upload_id IN (SELECT upload_id FROM ({VALUE_ERRORS}) AS e WHERE e.is_blocked) THEN 1
        WHEN upload_id IN (SELECT upload_id FROM ({DUPLICATE_KEYS})) THEN 2
        WHEN list_contains(found, 'insufficient_history') THEN 3
        ELSE 4 END AS passed
    FROM ({HEADER_CHECKS}) LEFT JOIN summaries USING (upload_id) LEFT JOIN codes USING (upload_id)
)
SELECT upload_id, passed = 4 AS dataset_valid,
    ['missing_required_columns', 'blocking_type_or_parse_errors', 'duplicate_keys',
        'insufficient_history'][passed + 1] AS reason,
    [code FOR code IN [
        CASE WHEN passed >= 1 AND len(extra_columns) > 0 THEN 'extra_columns' END,
        CASE WHEN passed >= 3 AND list_contains(found, 'sparse_meters') THEN 'sparse_meters' END,
        CASE WHEN passed = 4 AND list_contains(found, 'flatline') THEN 'flatline' END,
        CASE WHEN passed = 4 AND p99 > 100000 THEN 'high_scale' END,
        CASE WHEN passed = 4 AND p50 < 0.01 THEN 'low_scale' END
    ] IF code IS NOT NULL] AS warnings,
    CASE WHEN passed >= 3 THEN coalesce(all_rows, 0) END AS row_count,
    CASE WHEN passed >= 3 THEN coalesce(meters, 0) END AS meter_count,
    CASE WHEN passed >= 3 THEN first_date END AS date_min,
    CASE WHEN passed >= 3 THEN last_date END AS date_max,
    CASE WHEN passed = 4 THEN p50 END AS p50_kwh, CASE WHEN passed = 4 THEN p99 END AS p99_kwh
FROM levels"""

STRICT_SCHEMA_VIOLATIONS = f"""
WITH counts AS (
    SELECT upload_id,
        count(row_no) - count(nullif(meter_id, '')) AS bad_meter_id,
        count(row_no) - count(nullif(region_id, '')) AS bad_region_id,
        count(row_no) - count(reading_date) AS bad_date,
        count(row_no) - count(*) FILTER (consumption_kwh >= 0) AS bad_consumption,
        count(row_no) - count(*) FILTER (
            customer_type IN ('residential', 'commercial', 'industrial', 'agri')
        ) AS bad_customer_type,
        count(row_no) - count(*) FILTER (data_source = 'synthetic') AS bad_data_source,
        count(temperature_text) - count({PARSED_NUMBER.format("temperature_text")})
            AS bad_temperature,
        count(*) FILTER (
            lower(holiday_text) NOT IN ('true', 'false')
            OR lower(anomaly_text) NOT IN ('true', 'false')
        ) AS bad_flags
    FROM upload_files LEFT JOIN ({PARSED_ROWS}) USING (upload_id) GROUP BY upload_id
)
SELECT upload_id,
    NOT is_blocked AND len(extra_columns) = 0
        AND list_has_all(column_names, ['customer_type', 'region_id', 'data_source']) AS header_ok,
    counts.* EXCLUDE (upload_id),
    header_ok AND bad_meter_id + bad_region_id + bad_date + bad_consumption + bad_customer_type
        + bad_data_source + bad_temperature + bad_flags = 0 AS conforms
FROM upload_files JOIN ({HEADER_CHECKS}) USING (upload_id) JOIN counts USING (upload_id)"""

COERCED_ROWS = f"""
SELECT upload_id, row_no, meter_id, reading_date, consumption_kwh,
    coalesce(fault, CASE
        WHEN row_no < max(row_no) OVER (PARTITION BY upload_id, meter_id, reading_date, fault)
        THEN 'superseded' END) AS reject_reason
FROM (
    SELECT *, CASE
        WHEN meter_id IS NULL THEN 'null_meter_id'
        WHEN reading_date IS NULL THEN 'bad_date'
        WHEN consumption_kwh IS NULL THEN 'bad_consumption'
        WHEN consumption_kwh < 0 THEN 'negative_consumption' END AS fault
    FROM ({PARSED_ROWS})
)"""

LOADED_READINGS = f"""
SELECT meter_id, reading_date, consumption_kwh, upload_id
FROM ({PARSED_ROWS}) JOIN upload_files USING (upload_id) JOIN ({UPLOAD_VERDICTS}) USING (upload_id)
WHERE dataset_valid AND reading_date IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY meter_id, reading_date ORDER BY uploaded_at DESC, upload_id DESC) = 1"""

CSV_FIELD = '("([^"]|"")*"|[^",][^,]*|),'

PARSED_CSV_LINES = f"""
WITH stripped AS (
    SELECT file_id, line_no, regexp_replace(
        CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279))
            THEN line_text[2:] ELSE line_text END,
        chr(13) || '$', ''
    ) AS line
    FROM csv_lines
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '({CSV_FIELD})*') THEN [
        CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line || ',', '{CSV_FIELD}', 1)
    ] END AS cells
    FROM stripped
), matched AS (
    SELECT file_id, body.line_no,
        coalesce(len(body.cells) <> len(head.cells), true) AS is_malformed,
        CASE WHEN NOT is_malformed THEN body.cells END AS good,
        good[list_position(head.cells, 'meter_id')] AS meter_text,
        good[list_position(head.cells, 'date')] AS date_text,
        good[list_position(head.cells, 'consumption_kwh')] AS kwh_text
    FROM split AS body LEFT JOIN (SELECT * FROM split WHERE line_no = 1) AS head USING (file_id)
    WHERE body.line_no > 1 AND body.line <> '' AND body.line IS DISTINCT FROM head.line
)
SELECT file_id, line_no, is_malformed, nullif(meter_text, '') AS meter_id,
    {PARSED_DATE} AS reading_date, {PARSED_NUMBER.format("kwh_text")} AS consumption_kwh
FROM matched"""
