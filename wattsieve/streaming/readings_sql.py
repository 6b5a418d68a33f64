"""DuckDB reference queries used by the tests to verify the final streaming readings tables."""

from wattsieve.plans.detection_sql import ROLLING_SCORING_QUERY
from wattsieve.plans.health_sql import FLAT_RUNS_QUERY
from wattsieve.plans.history_sql import DEDUPLICATED_READINGS

CURRENT_READINGS = DEDUPLICATED_READINGS

ROLLING_ALERTS = f"""
WITH readings AS (SELECT 0 AS scope, * FROM ({CURRENT_READINGS}))
SELECT meter_id, reading_date, consumption_kwh, anomaly_score
FROM ({ROLLING_SCORING_QUERY}) WHERE predicted_anomaly"""

STUCK_PERIODS = f"""
WITH readings AS ({CURRENT_READINGS})
SELECT * FROM ({FLAT_RUNS_QUERY}) WHERE run_length >= 14"""

REGION_DAILY_LOAD = f"""
SELECT region_id, reading_date, count(*) AS reporting_meters, sum(consumption_kwh) AS total_kwh,
    count(*) / max(registered) AS coverage
FROM ({CURRENT_READINGS})
JOIN (SELECT *, count(*) OVER (PARTITION BY region_id) AS registered FROM meter_profiles)
    USING (meter_id)
GROUP BY region_id, reading_date"""
