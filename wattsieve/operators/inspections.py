"""Enrich field inspections with the meter's readings and alerts from before the visit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    lag,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from wattsieve.functions.frames import alias_columns
from wattsieve.functions.runs import series_window
from wattsieve.functions.skew import join_in_blocks, compute_salt
from wattsieve.operators.rolling import rolling_zscore

VISIT_KEY = ["meter_id", "inspected_on"]
LOOKBACK_DAYS = 90
# A day is unusual if it falls outside these multiples of the meter's baseline consumption.
HIGH_RATIO, LOW_RATIO = 1.5, 0.45

# Visit features and the neutral defaults imputed when there are no readings.
VISIT_FEATURE_DEFAULTS = {
    "readings": 0.0,
    "alerts": 0.0,
    "strongest_score": 0.0,
    "high_days": 0.0,
    "low_days": 0.0,
    "unusual_days": 0.0,
    "repeated_days": 0.0,
    "variation": 0.0,
    "peak_ratio": 1.0,
    "trough_ratio": 1.0,
    "year_ratio": 1.0,
}


def _distinct_inspections(inspections: DataFrame) -> DataFrame:
    return inspections.select("inspection_id", *VISIT_KEY, "finding").distinct()


def _distinct_visits(inspections: DataFrame) -> DataFrame:
    """Deduplicate inspections by meter and date, limiting each meter to one row per day."""
    return inspections.select(*VISIT_KEY).dropna().distinct()


def _score_visited_meters(readings: DataFrame, visits: DataFrame) -> DataFrame:
    return rolling_zscore(readings.join(visits, "meter_id", "semi"))


def alerts_before_inspections(
    inspections: DataFrame, readings: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Summarise each inspection's rolling alerts over the preceding ``lookback_days``.

    ``last_alert_date`` is the latest prior alert, however old. Visits and alerts are unioned into
    one timeline per meter to avoid a many-to-many join.
    """
    visits = _distinct_visits(inspections)
    alerts = _score_visited_meters(readings, visits).filter("predicted_anomaly")
    timeline = visits.unionByName(
        alerts.select("meter_id", "reading_date", "anomaly_score"),
        allowMissingColumns=True,
    ).withColumn("day_no", unix_date(coalesce("inspected_on", "reading_date")))

    meter_window = Window.partitionBy("meter_id").orderBy("day_no")
    lookback_window = meter_window.rangeBetween(-lookback_days, -1)
    history_window = meter_window.rangeBetween(Window.unboundedPreceding, -1)
    metrics = {
        f"alerts_{lookback_days}d": count("reading_date").over(lookback_window),
        f"max_score_{lookback_days}d": F.max("anomaly_score").over(lookback_window),
        "last_alert_date": F.max("reading_date").over(history_window),
    }
    alert_history = timeline.select(*VISIT_KEY, *alias_columns(**metrics))
    deduplicated = _distinct_inspections(inspections)
    joined = join_in_blocks(
        deduplicated, alert_history, VISIT_KEY, compute_salt("inspection_id"), "left"
    )
    return joined.select("inspection_id", "finding", *metrics).fillna(
        0, [f"alerts_{lookback_days}d"]
    )


def _days_near_visits(visits: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each visit to readings around its lookback window and the same window a year earlier.

    Adding a quarter bucket to the join key avoids matching a visit to the meter's full history.
    """

    def quarter_bucket(date_column, days_before=0):
        return floor((unix_date(date_column) - days_before) / LOOKBACK_DAYS)

    offsets = (1, LOOKBACK_DAYS, 365 + 1, 365 + LOOKBACK_DAYS)
    quarters = array_distinct(
        array(*[quarter_bucket("inspected_on", offset) for offset in offsets])
    )
    visit_buckets = visits.withColumn("quarter", explode(quarters))
    return visit_buckets.join(
        readings.withColumn("quarter", quarter_bucket("reading_date")),
        ["meter_id", "quarter"],
    )


def _visit_features(visits: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute features over each visit's lookback window, including a year-over-year ratio."""
    kwh = col("consumption_kwh")
    meter_window = series_window()
    # The baseline excludes the last two weeks so that an ongoing drift doesn't inflate it.
    baseline = avg(kwh).over(meter_window.rowsBetween(-42, -15))
    flags = {
        "is_high": kwh > HIGH_RATIO * baseline,
        "is_low": kwh < LOW_RATIO * baseline,
        "is_repeat": kwh == lag(kwh).over(meter_window),
    }
    joined = _days_near_visits(
        visits, _score_visited_meters(readings, visits).withColumns(flags)
    )
    age_days = datediff("inspected_on", "reading_date")

    def lookback_value(name, days_before=0):
        return when((age_days - days_before).between(1, LOOKBACK_DAYS), col(name))

    recent_kwh = lookback_value("consumption_kwh")
    mean_kwh = avg(recent_kwh)
    features = alias_columns(
        readings=count(recent_kwh),
        alerts=count_if(lookback_value("predicted_anomaly")),
        strongest_score=F.max(lookback_value("anomaly_score")),
        high_days=count_if(lookback_value("is_high")),
        low_days=count_if(lookback_value("is_low")),
        unusual_days=count_if(lookback_value("is_high") | lookback_value("is_low")),
        repeated_days=count_if(lookback_value("is_repeat")),
        variation=try_divide(stddev_samp(recent_kwh), mean_kwh),
        peak_ratio=try_divide(F.max(recent_kwh), mean_kwh),
        trough_ratio=try_divide(F.min(recent_kwh), mean_kwh),
        year_ratio=try_divide(mean_kwh, avg(lookback_value("consumption_kwh", 365))),
    )
    return joined.groupBy(*VISIT_KEY).agg(*features)


def build_inspection_examples(
    inspections: DataFrame, readings: DataFrame, test_start: date
) -> DataFrame:
    """Build one example per inspection with a meter and a finding, using only prior readings.

    ``confirmed`` is true if an issue was found. Visits on or after ``test_start`` are held out.
    """
    labelled = _distinct_inspections(inspections.dropna(subset=["meter_id", "finding"]))
    features = _visit_features(_distinct_visits(labelled), readings)
    examples = join_in_blocks(
        labelled, features, VISIT_KEY, compute_salt("inspection_id"), "left"
    )
    return examples.fillna(VISIT_FEATURE_DEFAULTS).select(
        "inspection_id",
        (col("finding") != "no_issue").alias("confirmed"),
        when(col("inspected_on") < test_start, "train")
        .otherwise("test")
        .alias("split_name"),
        *[F.round(name, 9).alias(name) for name in VISIT_FEATURE_DEFAULTS],
    )
