"""DuckDB reference queries for the daily anomaly scores, used by the tests to verify the jobs.

Queries whose names end in ``_SCORING_QUERY`` read from a ``readings`` relation and treat each
``scope`` value as a separate dataset.
"""

ALL_READINGS = "SELECT 0 AS scope, * FROM consumption_daily"

ROLLING_SCORING_QUERY = """
SELECT *, coalesce(anomaly_score > 3, false) AS predicted_anomaly
FROM (
    SELECT *,
        CASE WHEN count(*) OVER w = 14 AND min(consumption_kwh) OVER w < max(consumption_kwh) OVER w
            THEN abs(consumption_kwh - avg(consumption_kwh) OVER w)
                / stddev_samp(consumption_kwh) OVER w
        END AS anomaly_score
    FROM readings
    WINDOW w AS (PARTITION BY scope, meter_id ORDER BY reading_date ROWS 13 PRECEDING)
)"""

SEASONAL_SCORING_QUERY = """
WITH residuals AS (
    SELECT *, consumption_kwh - median(consumption_kwh)
        OVER (PARTITION BY scope, meter_id, month(reading_date)) AS residual
    FROM readings
), distances AS (
    SELECT *, abs(residual - median(residual) OVER (PARTITION BY scope, meter_id)) AS distance
    FROM residuals
), spreads AS (
    SELECT *, median(distance) OVER (PARTITION BY scope, meter_id) AS spread FROM distances
)
SELECT *, CASE WHEN spread >= 1e-9 THEN 0.6745 * distance / spread END AS seasonal_score
FROM spreads"""

ROLLING_DAYS = (
    f"WITH readings AS ({ALL_READINGS}) SELECT * FROM ({ROLLING_SCORING_QUERY})"
)
SEASONAL_DAYS = (
    f"WITH readings AS ({ALL_READINGS}) SELECT * FROM ({SEASONAL_SCORING_QUERY})"
)

ROLLING_SCORES = f"""
SELECT meter_id, reading_date, consumption_kwh, anomaly_score, predicted_anomaly
FROM ({ROLLING_DAYS})"""

SEASONAL_MEDIAN_SCORES = f"""
SELECT meter_id, reading_date, residual, seasonal_score,
    coalesce(
        seasonal_score - quantile_cont(seasonal_score, 0.98) OVER (PARTITION BY meter_id) > 1e-9,
        false
    ) AS is_flagged
FROM ({SEASONAL_DAYS})"""

PRIOR_DAYS_SCORES = """
SELECT *,
    CASE WHEN signed_score > 3 + 1e-9 THEN 'spike' WHEN signed_score < -3 - 1e-9 THEN 'drop' END
        AS direction
FROM (
    SELECT meter_id, reading_date, count(*) OVER w AS baseline_days,
        CASE WHEN count(*) OVER w >= 7 AND min(consumption_kwh) OVER w < max(consumption_kwh) OVER w
            THEN (consumption_kwh - avg(consumption_kwh) OVER w)
                / stddev_samp(consumption_kwh) OVER w
        END AS signed_score
    FROM consumption_daily
    WINDOW w AS (
        PARTITION BY meter_id ORDER BY reading_date
        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)"""

WEATHER_SCORES = """
WITH measured AS (
    SELECT * FROM consumption_daily WHERE isfinite(temperature_c)
), lines AS (
    SELECT meter_id, regr_slope(consumption_kwh, temperature_c) AS kwh_per_degree,
        regr_intercept(consumption_kwh, temperature_c) AS intercept
    FROM measured GROUP BY meter_id HAVING count(*) >= 30 AND count(DISTINCT temperature_c) > 1
), fitted AS (
    SELECT *, intercept + kwh_per_degree * temperature_c AS expected_kwh,
        consumption_kwh - expected_kwh AS rest
    FROM measured LEFT JOIN lines USING (meter_id)
), distances AS (
    SELECT *, abs(rest - median(rest) OVER (PARTITION BY meter_id)) AS distance FROM fitted
), spreads AS (
    SELECT *, median(distance) OVER (PARTITION BY meter_id) AS spread FROM distances
)
SELECT meter_id, reading_date, kwh_per_degree, expected_kwh,
    CASE WHEN spread >= 1e-9 THEN 0.6745 * distance / spread END AS weather_score
FROM spreads"""

TOP_DAYS = f"""
SELECT row_number() OVER (ORDER BY round(seasonal_score, 6) DESC, meter_id, reading_date)
        AS day_rank,
    meter_id, reading_date, consumption_kwh, seasonal_score, generated_anomaly
FROM ({SEASONAL_DAYS}) WHERE seasonal_score IS NOT NULL QUALIFY day_rank <= 500"""
