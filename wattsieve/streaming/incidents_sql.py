"""DuckDB reference queries used by the tests to verify the final streaming incident tables."""

from wattsieve.plans.health_sql import EXPECTED_KWH
from wattsieve.plans.history_sql import VALID_MESSAGES
from wattsieve.streaming.quality_sql import RECEIVED_DAY

PROFILE_INCIDENTS = f"""
WITH flagged AS (
    SELECT meter_id, reading_date,
        max(abs(consumption_kwh - {EXPECTED_KWH}) / (0.1 * base_consumption)) AS score
    FROM ({VALID_MESSAGES}) JOIN meter_profiles USING (meter_id)
    WHERE base_consumption > 0 AND {RECEIVED_DAY} - reading_date <= 7
    GROUP BY meter_id, reading_date HAVING score > 3.5
), gaps AS (
    SELECT *,
        reading_date - lag(reading_date) OVER (PARTITION BY meter_id ORDER BY reading_date) AS gap
    FROM flagged
), chains AS (
    SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY meter_id ORDER BY reading_date) AS breaks
    FROM gaps
)
SELECT meter_id, min(reading_date) AS start_date, max(reading_date) AS end_date,
    count(*) AS duration_days, max(score) AS max_score
FROM chains GROUP BY meter_id, breaks"""

LIVE_INSPECTION_LIST = f"""
WITH features AS (
    SELECT meter_id, count(*) AS num_incidents, sum(duration_days)::BIGINT AS total_incident_days,
        max(max_score) AS max_score
    FROM ({PROFILE_INCIDENTS}) GROUP BY meter_id
), percentiles AS (
    SELECT *, (rank() OVER w / count(*) OVER () + cume_dist() OVER w) / 2 AS score_pct
    FROM features WINDOW w AS (ORDER BY round(max_score, 6))
), risk AS (
    SELECT *, 0.9 * score_pct + 0.1 * ln(1 + total_incident_days) AS risk_score FROM percentiles
)
SELECT row_number() OVER (ORDER BY round(risk_score, 9) DESC, meter_id) AS inspection_rank, *
FROM risk QUALIFY inspection_rank <= 30"""
