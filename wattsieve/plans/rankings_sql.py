"""DuckDB reference queries that the tests use to verify the quick ranking jobs."""

from wattsieve.plans.detection_sql import (
    ALL_READINGS,
    ROLLING_SCORING_QUERY,
    SEASONAL_SCORING_QUERY,
)

RANKING_QUERY = f"""
WITH candidates AS (
    SELECT scope, meter_id, reading_date, anomaly_score, seasonal_score
    FROM ({ROLLING_SCORING_QUERY}) JOIN ({SEASONAL_SCORING_QUERY}) USING (scope, meter_id, reading_date)
    QUALIFY predicted_anomaly
        OR seasonal_score >= quantile_cont(seasonal_score, 0.995) OVER (PARTITION BY scope) - 1e-9
), gaps AS (
    SELECT *, reading_date
        - lag(reading_date) OVER (PARTITION BY scope, meter_id ORDER BY reading_date) AS gap
    FROM candidates
), features AS (
    SELECT scope, meter_id, count(*) FILTER (gap IS NULL OR gap > 2) AS num_incidents,
        count(*) AS total_incident_days, coalesce(max(anomaly_score), 0) AS max_rolling_score,
        coalesce(max(seasonal_score), 0) AS max_seasonal_score
    FROM gaps GROUP BY scope, meter_id
), percentiles AS (
    SELECT *,
        (rank() OVER by_rolling / count(*) OVER everyone + cume_dist() OVER by_rolling) / 2
            AS roll_pct,
        (rank() OVER by_season / count(*) OVER everyone + cume_dist() OVER by_season) / 2
            AS seasonal_pct
    FROM features
    WINDOW everyone AS (PARTITION BY scope),
        by_rolling AS (PARTITION BY scope ORDER BY round(max_rolling_score, 6)),
        by_season AS (PARTITION BY scope ORDER BY round(max_seasonal_score, 6))
), risk AS (
    SELECT *, 0.6 * roll_pct + 0.3 * seasonal_pct + 0.1 * ln(1 + total_incident_days)
        AS final_risk_score
    FROM percentiles
)
SELECT *, row_number() OVER (PARTITION BY scope ORDER BY round(final_risk_score, 9) DESC, meter_id)
    AS inspection_rank
FROM risk"""

QUICK_RANKING = f"""
WITH readings AS ({ALL_READINGS}) SELECT * EXCLUDE (scope) FROM ({RANKING_QUERY})"""

YEARLY_RANKS = f"""
WITH readings AS (
    SELECT year(reading_date)::INTEGER AS scope, * FROM consumption_daily
), ranked AS ({RANKING_QUERY})
SELECT this.scope AS reading_year, this.meter_id, this.final_risk_score, this.inspection_rank,
    earlier.inspection_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier ON earlier.meter_id = this.meter_id AND earlier.scope = this.scope - 1
"""

REGIONAL_LISTS = f"""
SELECT region AS region_id,
    row_number() OVER (PARTITION BY region ORDER BY inspection_rank) AS region_rank,
    meter_id, inspection_rank, final_risk_score
FROM (
    SELECT *, coalesce(region_id, 'unassigned') AS region
    FROM ({QUICK_RANKING}) LEFT JOIN meter_profiles USING (meter_id)
)
QUALIFY region_rank <= 10"""
