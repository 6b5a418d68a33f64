"""DuckDB reference queries used by the tests to verify the final streaming feed quality tables."""

RECEIVED_DAY = "make_timestamp(epoch_us(received_at))::DATE"

DAILY_FAULT_COUNTS = f"""
SELECT {RECEIVED_DAY} AS received_day, count(*) AS messages,
    count(*) - count(nullif(meter_id, '')) AS missing_meter_ids,
    count(*) - count(reading_date) AS null_dates,
    count(*) - count(*) FILTER (isfinite(consumption_kwh)) AS bad_numbers,
    count(*) FILTER (isfinite(consumption_kwh) AND consumption_kwh < 0) AS negative_values,
    count(*) FILTER ({RECEIVED_DAY} - reading_date > 7) AS late_messages
FROM (SELECT DISTINCT * FROM reading_feed) GROUP BY received_day"""

SILENCES = """
SELECT meter_id, received_at AS last_seen_at,
    lead(received_at) OVER (PARTITION BY meter_id ORDER BY received_at) AS resumed_at
FROM reading_feed WHERE meter_id <> ''
QUALIFY epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM reading_feed)))
    - epoch_us(last_seen_at) > 72 * 3600e6"""
