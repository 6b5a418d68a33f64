"""DuckDB reference queries used by the tests to verify the health check jobs."""

EXPECTED_KWH = """
    base_consumption * (1 + seasonality_strength * sin(2 * pi() * dayofyear(reading_date) / 365))"""

STORE_PROFILE = """
SELECT count(*) AS row_count, count(DISTINCT meter_id) AS meter_count,
    min(reading_date) AS date_min, max(reading_date) AS date_max, true AS has_generated_anomaly
FROM consumption_daily"""

HISTORY_COVERAGE = """
SELECT meter_id, min(reading_date) AS first_date, max(reading_date) AS last_date,
    count(*) AS observed_days, last_date - first_date + 1 AS span_days,
    1 - observed_days / span_days AS missing_ratio, observed_days < 30 AS is_short,
    2 * observed_days < span_days AS is_sparse
FROM consumption_daily GROUP BY meter_id"""

FLAT_RUNS_QUERY = """
SELECT meter_id, min(reading_date) AS run_start, max(reading_date) AS run_end,
    count(*) AS run_length, consumption_kwh AS run_kwh
FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY reading_date)
        - row_number() OVER (PARTITION BY meter_id, consumption_kwh ORDER BY reading_date) AS island
    FROM readings
)
GROUP BY meter_id, consumption_kwh, island"""

LONGEST_FLAT_RUNS = f"""
WITH readings AS (SELECT * FROM consumption_daily)
SELECT meter_id, run_length, run_start, run_end, run_kwh, run_length >= 14 AS is_flatline
FROM ({FLAT_RUNS_QUERY})
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY run_length DESC, run_start) = 1"""

UNIT_SCALES = """
SELECT meter_id, quantile_cont(consumption_kwh, 0.5) AS p50_kwh,
    quantile_cont(consumption_kwh, 0.99) AS p99_kwh,
    p99_kwh > 100000 AS too_high, p50_kwh < 0.01 AS too_low,
    (SELECT quantile_cont(consumption_kwh, 0.5) FROM consumption_daily) AS overall_p50_kwh,
    (SELECT quantile_cont(consumption_kwh, 0.99) FROM consumption_daily) AS overall_p99_kwh
FROM consumption_daily GROUP BY meter_id"""

FILLED_CALENDAR = """
WITH calendar AS (
    SELECT meter_id,
        unnest(generate_series(min(reading_date), max(reading_date), INTERVAL 1 DAY))::DATE AS today
    FROM consumption_daily GROUP BY meter_id
)
SELECT calendar.meter_id, today AS reading_date,
    a.consumption_kwh + (b.consumption_kwh - a.consumption_kwh) * (today - a.reading_date)
        / greatest(b.reading_date - a.reading_date, 1) AS consumption_kwh,
    today <> a.reading_date AS is_filled,
    greatest(b.reading_date - a.reading_date - 1, 0) AS gap_length
FROM calendar
ASOF JOIN consumption_daily AS a ON a.meter_id = calendar.meter_id AND today >= a.reading_date
ASOF JOIN consumption_daily AS b ON b.meter_id = calendar.meter_id AND today <= b.reading_date"""

REGISTER_RECONCILIATION = """
WITH kept AS (
    SELECT meter_id, count(*) AS day_count, list_sort(list_distinct(list(customer_type))) AS kinds
    FROM consumption_daily GROUP BY meter_id
), sent AS (
    SELECT meter_id, count(DISTINCT message_id) AS messages
    FROM reading_feed WHERE meter_id IS NOT NULL GROUP BY meter_id
)
SELECT meter_id, region_id IS NOT NULL AS is_registered, coalesce(day_count, 0) AS stored_days,
    coalesce(messages, 0) AS feed_messages, coalesce(kinds, []) AS stored_types,
    len([kind FOR kind IN stored_types IF kind <> customer_type]) > 0 AS type_conflict
FROM meter_profiles FULL JOIN kept USING (meter_id) FULL JOIN sent USING (meter_id)"""

CONSUMPTION_SUMMARY = """
SELECT customer_type, count(*) AS row_count, count(DISTINCT meter_id) AS meter_count,
    avg(consumption_kwh) AS mean_kwh, stddev_samp(consumption_kwh) AS std_kwh,
    min(consumption_kwh) AS min_kwh, quantile_cont(consumption_kwh, 0.25) AS p25_kwh,
    quantile_cont(consumption_kwh, 0.5) AS p50_kwh, quantile_cont(consumption_kwh, 0.75) AS p75_kwh,
    max(consumption_kwh) AS max_kwh
FROM consumption_daily GROUP BY customer_type"""

MONTHLY_SHORTFALL = f"""
SELECT meter_id, date_trunc('month', reading_date)::DATE AS month_start, count(*) AS reading_count,
    sum(consumption_kwh) AS metered_kwh,
    sum(greatest({EXPECTED_KWH}, 0)) FILTER (base_consumption IS NOT NULL) AS expected_kwh,
    metered_kwh / nullif(expected_kwh, 0) AS metered_share
FROM consumption_daily LEFT JOIN meter_profiles USING (meter_id) GROUP BY meter_id, month_start"""

EXAMPLE_SERIES = """
WITH chosen AS (
    SELECT customer_type AS example_role, min(meter_id) AS meter_id FROM consumption_daily
    WHERE customer_type IN ('residential', 'commercial') GROUP BY customer_type
    UNION ALL (
        SELECT 'most_anomalous', meter_id FROM consumption_daily WHERE generated_anomaly
        GROUP BY meter_id ORDER BY count(*) DESC, meter_id LIMIT 1
    )
)
SELECT example_role, meter_id, reading_date, consumption_kwh, generated_anomaly
FROM chosen JOIN consumption_daily USING (meter_id)"""
