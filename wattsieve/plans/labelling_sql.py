"""DuckDB reference queries used by the tests to verify the weak labelling jobs."""

CHRONIC_LABELS = """
SELECT *, true_anomaly_days >= label_threshold AS label
FROM (
    SELECT meter_id, count(*) AS true_anomaly_days,
        quantile_cont(count(*), 0.8) OVER () AS label_threshold
    FROM consumption_daily WHERE generated_anomaly GROUP BY meter_id
)"""

ANY_ANOMALY_LABELS = """
SELECT *, count(*) OVER (PARTITION BY label) AS meters_with_label
FROM (SELECT meter_id, max(generated_anomaly) AS label FROM consumption_daily GROUP BY meter_id)"""

LABEL_SUMMARY = f"""
SELECT CASE label WHEN true THEN 'high_risk' WHEN false THEN 'low_risk' ELSE 'all' END
        AS label_group,
    count(*) AS meter_count, avg(true_anomaly_days) AS mean_days,
    stddev_samp(true_anomaly_days) AS std_days, min(true_anomaly_days) AS min_days,
    quantile_cont(true_anomaly_days, 0.25) AS p25_days,
    quantile_cont(true_anomaly_days, 0.5) AS p50_days,
    quantile_cont(true_anomaly_days, 0.75) AS p75_days, max(true_anomaly_days) AS max_days
FROM ({CHRONIC_LABELS}) GROUP BY ROLLUP (label) HAVING count(*) > 0"""
