"""DuckDB reference queries for the expected exports, used by the tests to verify the jobs."""

from wattsieve.plans.health_sql import EXPECTED_KWH

EXPECTED_READINGS = f"""
SELECT meter_id, reading_date, customer_type, region_id,
    round(greatest({EXPECTED_KWH}, 0), 2) AS consumption_kwh,
    'synthetic' AS data_source, false AS generated_anomaly
FROM (
    SELECT *, DATE '2023-01-01' + unnest(range(730))::INTEGER AS reading_date FROM meter_profiles
)"""

METER_TOTALS_BY_FORMAT = """
SELECT unnest(['csv', 'parquet']) AS file_format, meter_id, count(*) AS row_count,
    min(reading_date) AS date_min, max(reading_date) AS date_max, sum(consumption_kwh) AS total_kwh,
    count(*) - count(temperature_c) AS null_temperatures,
    count(*) FILTER (generated_anomaly) AS true_anomaly_days
FROM consumption_daily GROUP BY meter_id"""
