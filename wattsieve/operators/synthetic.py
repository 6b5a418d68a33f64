"""Synthetic readings from meter register profiles, and labelled anomalies for testing detectors."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_get,
    bit_or,
    col,
    count,
    date_add,
    dayofyear,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sin,
    trunc,
    try_divide,
    when,
)

from wattsieve.functions.draws import normal, uniform
from wattsieve.functions.frames import alias_columns
from wattsieve.functions.runs import series_window
from wattsieve.operators.strict_schema import DATA_SOURCE
from wattsieve.sources.tables import READING_KEY

# Event probability and multiplier range for each kind of anomaly.
EVENT_PROBABILITIES = {"spike": 0.6, "drop": 0.3, "drift": 0.1}
FACTOR_RANGES = {"spike": (2.5, 4.0), "drop": (0.1, 0.3), "drift": (1.5, 2.0)}
DRIFT_READINGS = 14

EXPANDED_ROWS_PER_TASK = 5_000_000


def declared_kwh(day: Column | str) -> Column:
    """Return a profile's expected daily kWh: base consumption with sinusoidal yearly seasonality."""
    seasonality = col("seasonality_strength") * sin(2 * math.pi * dayofyear(day) / 365)
    return col("base_consumption") * (1 + seasonality)


def expand_profiles(
    profiles: DataFrame,
    *,
    start: date = date(2023, 1, 1),
    days: int = 730,
    noise: float = 0.0,
    seed: int = 42,
) -> DataFrame:
    """Generate one reading per profile and day.

    ``noise`` is the standard deviation as a fraction of base consumption.
    """
    # Size partitions by the output, which is hundreds of times larger than the input.
    parallelism = profiles.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, profiles.count() * days // EXPANDED_ROWS_PER_TASK)
    calendar = (
        profiles.repartition(num_partitions, "meter_id")
        .withColumn("offset", explode(sequence(lit(0), lit(days - 1), lit(1))))
        .withColumn("reading_date", date_add(lit(start), "offset"))
    )
    kwh = declared_kwh("reading_date")
    if noise:
        kwh += noise * col("base_consumption") * normal(seed, "noise", *READING_KEY)
    return calendar.select(
        *READING_KEY,
        "customer_type",
        "region_id",
        *alias_columns(
            consumption_kwh=F.round(greatest(kwh, lit(0.0)), 2),
            data_source=lit(DATA_SOURCE),
            generated_anomaly=lit(False),
        ),
    )


def _with_slots(readings: DataFrame, seed: int) -> DataFrame:
    """Split each series into drift-length slots from a random offset; leftover rows get null."""
    window = series_window()
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed = readings.withColumns(
        {
            "_place": row_number().over(window) - 1,
            "_length": count("*").over(full_frame),
        }
    )
    num_starts = greatest(col("_length") - DRIFT_READINGS + 1, lit(1))
    offset = floor(
        uniform(seed, "offset", "meter_id") * least(num_starts, lit(DRIFT_READINGS))
    )
    slot = floor((col("_place") - offset) / DRIFT_READINGS)
    num_slots = floor((col("_length") - offset) / DRIFT_READINGS)
    return indexed.withColumns(
        {"_slot": when(slot.between(0, num_slots - 1), slot), "_slots": num_slots}
    )


def _draw_anomaly_kind(rate: float, seed: int) -> Column:
    """Sample drifts per slot, then spikes and drops per reading outside the drifts."""
    events_per_row = rate / (1 + EVENT_PROBABILITIES["drift"] * (DRIFT_READINGS - 1))
    row_probs = {
        kind: events_per_row * prob for kind, prob in EVENT_PROBABILITIES.items()
    }
    slot_draw = (
        uniform(seed, "drift", "meter_id", "_slot") * col("_slots") / col("_length")
    )
    row_draw = uniform(seed, "single", *READING_KEY) * (
        1 - row_probs["drift"] * DRIFT_READINGS
    )
    return (
        when(col("_slot").isNotNull() & (slot_draw < row_probs["drift"]), "drift")
        .when(row_draw < row_probs["spike"], "spike")
        .when(row_draw < row_probs["spike"] + row_probs["drop"], "drop")
    )


def _draw_anomaly_factor(seed: int) -> Column:
    kind = col("anomaly_kind")
    event_id = when(kind == "drift", col("_slot")).otherwise(col("_place"))
    draw = uniform(seed, "factor", "meter_id", kind, event_id)
    factor = lit(1.0)
    for name, (low, high) in FACTOR_RANGES.items():
        factor = when(kind == name, low + (high - low) * draw).otherwise(factor)
    return factor


def inject_anomalies(
    readings: DataFrame, *, rate: float = 0.02, seed: int = 42
) -> DataFrame:
    """Scale about ``rate`` of the readings to inject non-overlapping spikes, drops and drifts.

    Sets ``generated_anomaly`` and adds ``original_kwh``, ``anomaly_kind`` and ``factor``. Random
    draws are independent, so one pass is enough and row order doesn't matter.
    """
    if not 0 <= rate <= 0.5:
        raise ValueError("rate must lie from 0 to 0.5")
    return (
        _with_slots(readings, seed)
        .withColumn("original_kwh", col("consumption_kwh"))
        .withColumn("anomaly_kind", _draw_anomaly_kind(rate, seed))
        .withColumn("factor", _draw_anomaly_factor(seed))
        .withColumn("consumption_kwh", col("original_kwh") * col("factor"))
        .withColumn("generated_anomaly", col("anomaly_kind").isNotNull())
        .drop("_place", "_length", "_slot", "_slots")
    )


def monthly_shortfall(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare metered and declared energy per meter and month, over days that have a reading.

    The days are encoded as a bitmask, so only one row per meter and month is joined with the
    register.
    """
    month = trunc("reading_date", "month").alias("month_start")
    monthly_totals = readings.groupBy("meter_id", month).agg(
        *alias_columns(
            reading_count=count("*"),
            metered_kwh=F.sum("consumption_kwh"),
            days_read=bit_or(expr("shiftleft(1, day(reading_date) - 1)")),
        )
    )

    def add_declared_kwh(acc, offset):
        declared = greatest(declared_kwh(date_add("month_start", offset)), lit(0.0))
        return acc + bit_get("days_read", offset) * declared

    expected = aggregate(sequence(lit(0), lit(30)), lit(0.0), add_declared_kwh)
    comparison = monthly_totals.join(profiles, "meter_id", "left").select(
        *monthly_totals.drop("days_read").columns,
        when(col("base_consumption").isNotNull(), expected).alias("expected_kwh"),
    )
    return comparison.withColumn(
        "metered_share", try_divide("metered_kwh", "expected_kwh")
    )
