"""DuckDB reference queries used by the tests to verify the feed merge jobs."""

from wattsieve.plans.detection_sql import ROLLING_DAYS, ROLLING_SCORING_QUERY
from wattsieve.plans.rankings_sql import RANKING_QUERY

VALID_MESSAGES = """
SELECT * FROM reading_feed
WHERE meter_id <> '' AND reading_date IS NOT NULL
    AND isfinite(consumption_kwh) AND consumption_kwh >= 0"""

DEDUPLICATED_READINGS = f"""
SELECT meter_id, reading_date, consumption_kwh, message_id, received_at FROM ({VALID_MESSAGES})
QUALIFY row_number()
    OVER (PARTITION BY meter_id, reading_date ORDER BY received_at DESC, message_id DESC) = 1"""

MERGED_HISTORY = f"""
SELECT meter_id, reading_date,
    coalesce(sent.consumption_kwh, kept.consumption_kwh) AS consumption_kwh,
    kept.consumption_kwh AS previous_kwh,
    CASE WHEN kept.consumption_kwh IS NULL THEN 'inserted'
        WHEN kept.consumption_kwh <> sent.consumption_kwh THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM consumption_daily AS kept
FULL JOIN ({DEDUPLICATED_READINGS}) AS sent USING (meter_id, reading_date)"""

RESCORED_DAYS = f"""
WITH readings AS (SELECT 0 AS scope, * FROM ({MERGED_HISTORY}))
SELECT meter_id, reading_date, fresh.anomaly_score, fresh.predicted_anomaly,
    stale.predicted_anomaly AS previous_flag
FROM ({ROLLING_SCORING_QUERY}) AS fresh
LEFT JOIN ({ROLLING_DAYS}) AS stale USING (meter_id, reading_date)
QUALIFY bool_or(change_kind <> 'unchanged')
    OVER (PARTITION BY meter_id ORDER BY reading_date ROWS 13 PRECEDING)"""

RANK_MOVEMENTS = f"""
WITH readings AS (
    SELECT * FROM (
        SELECT 'old' AS scope, meter_id, reading_date, consumption_kwh FROM consumption_daily
        UNION ALL
        SELECT 'new', meter_id, reading_date, consumption_kwh FROM ({MERGED_HISTORY})
    )
    QUALIFY count(*) OVER (PARTITION BY scope, meter_id) >= 30
)
SELECT meter_id,
    max(inspection_rank) FILTER (scope = 'old') AS old_rank,
    max(inspection_rank) FILTER (scope = 'new') AS new_rank,
    max(final_risk_score) FILTER (scope = 'old') AS old_score,
    max(final_risk_score) FILTER (scope = 'new') AS new_score,
    old_rank - new_rank AS places_gained
FROM ({RANKING_QUERY}) GROUP BY meter_id"""
