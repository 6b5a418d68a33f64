"""DuckDB reference queries that the tests use to verify the regional analysis jobs."""

from wattsieve.plans.detection_sql import ROLLING_DAYS

PEER_OUTLIERS = """
WITH scaled AS (
    SELECT meter_id, reading_date, region_id,
        consumption_kwh / nullif(median(consumption_kwh) OVER (PARTITION BY meter_id), 0)
            AS relative_use
    FROM consumption_daily
), peers AS (
    SELECT *, count(*) OVER w AS peer_count, median(relative_use) OVER w AS peer_median
    FROM scaled WHERE region_id IS NOT NULL AND relative_use IS NOT NULL
    WINDOW w AS (PARTITION BY region_id, reading_date)
), spreads AS (
    SELECT *,
        median(abs(relative_use - peer_median)) OVER (PARTITION BY region_id, reading_date)
            AS spread
    FROM peers
)
SELECT * EXCLUDE (spread), 0.6745 * (relative_use - peer_median) / spread AS peer_score
FROM spreads WHERE peer_count >= 5 AND spread >= 1e-9 AND abs(peer_score) > 3.5"""

REGION_WIDE_DAYS = f"""
SELECT region_id, reading_date, count(*) AS reporting_meters,
    count(*) FILTER (predicted_anomaly) AS flagged_meters,
    flagged_meters / reporting_meters AS flagged_share
FROM ({ROLLING_DAYS}) WHERE region_id IS NOT NULL
GROUP BY region_id, reading_date HAVING flagged_meters >= 3 AND flagged_share >= 0.25"""

LINKED_GROUPS = f"""
WITH RECURSIVE flags AS (
    SELECT meter_id, region_id, reading_date FROM ({ROLLING_DAYS}) WHERE predicted_anomaly
), links AS (
    SELECT a.meter_id, b.meter_id AS other
    FROM flags AS a JOIN flags AS b USING (region_id, reading_date)
    WHERE a.meter_id <> b.meter_id GROUP BY a.meter_id, b.meter_id HAVING count(*) >= 6
), reached (meter_id, other) AS (
    SELECT meter_id, meter_id FROM links
    UNION
    SELECT reached.meter_id, links.other FROM reached JOIN links ON links.meter_id = reached.other
)
SELECT meter_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.meter_id = reached.meter_id) AS direct_links
FROM reached GROUP BY meter_id"""
