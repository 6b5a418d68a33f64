"""DuckDB reference queries for the detector metrics, used by the tests to verify the jobs."""

from wattsieve.plans.detection_sql import ROLLING_DAYS, SEASONAL_DAYS

CONFUSION_MATRIX_COLUMNS = """
    count(*) FILTER (NOT flag AND NOT generated_anomaly) AS tn,
    count(*) FILTER (flag AND NOT generated_anomaly) AS fp,
    count(*) FILTER (NOT flag AND generated_anomaly) AS fn,
    count(*) FILTER (flag AND generated_anomaly) AS tp,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score"""

ROLLING_QUALITY = f"""
SELECT {CONFUSION_MATRIX_COLUMNS},
    avg(generated_anomaly::INTEGER) FILTER (place <= 100) AS precision_at_100,
    avg(generated_anomaly::INTEGER) FILTER (place <= 500) AS precision_at_500
FROM (
    SELECT predicted_anomaly AS flag, generated_anomaly,
        row_number() OVER (ORDER BY anomaly_score DESC NULLS LAST, meter_id, reading_date) AS place
    FROM ({ROLLING_DAYS}) WHERE generated_anomaly IS NOT NULL
)"""

ROLLING_SWEEP = f"""
WITH scored AS (
    SELECT window_rows, generated_anomaly,
        CASE WHEN count(*) OVER w = window_rows
            AND min(consumption_kwh) OVER w < max(consumption_kwh) OVER w
            THEN abs(consumption_kwh - avg(consumption_kwh) OVER w)
                / stddev_samp(consumption_kwh) OVER w
        END AS score
    FROM (SELECT *, unnest([7, 14, 28]) AS window_rows FROM consumption_daily)
    WINDOW w AS (
        PARTITION BY window_rows, meter_id ORDER BY reading_date ROWS window_rows - 1 PRECEDING
    )
), flagged AS (
    SELECT *, coalesce(score > threshold_tenths / 10 + 1e-9, false) AS flag
    FROM (SELECT *, unnest([20, 25, 30, 35]) AS threshold_tenths FROM scored)
)
SELECT window_rows, threshold_tenths, tp, fp, fn, precision_score, recall_score
FROM (
    SELECT window_rows, threshold_tenths, {CONFUSION_MATRIX_COLUMNS}
    FROM flagged GROUP BY window_rows, threshold_tenths
)"""

DAY_SCORE_AUC = f"""
WITH scores AS (
    SELECT 'rolling' AS detector, round(anomaly_score, 6) AS score, generated_anomaly AS truth
    FROM ({ROLLING_DAYS})
    UNION ALL
    SELECT 'seasonal_median', round(seasonal_score, 6), generated_anomaly FROM ({SEASONAL_DAYS})
), ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM scores WHERE score IS NOT NULL AND truth IS NOT NULL
    WINDOW w AS (PARTITION BY detector ORDER BY score)
)
SELECT detector, count(*) FILTER (truth) AS positives, count(*) FILTER (NOT truth) AS negatives,
    (sum(mean_rank) FILTER (truth) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc
FROM (SELECT unnest(['rolling', 'seasonal_median']) AS detector) LEFT JOIN ranked USING (detector)
GROUP BY detector"""

ALERTS_BEFORE_INSPECTIONS = f"""
SELECT inspection_id, finding,
    count(*) FILTER (inspected_on - reading_date <= 90) AS alerts_90d,
    max(anomaly_score) FILTER (inspected_on - reading_date <= 90) AS max_score_90d,
    max(reading_date) AS last_alert_date
FROM (SELECT DISTINCT * FROM field_inspections) AS visit
LEFT JOIN (SELECT * FROM ({ROLLING_DAYS}) WHERE predicted_anomaly) AS alert
    ON alert.meter_id = visit.meter_id AND reading_date < inspected_on
GROUP BY inspection_id, finding"""
