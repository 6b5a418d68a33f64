"""Incremental updates to flatline runs when readings are added or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lag, lit

from wattsieve.functions.frames import alias_columns
from wattsieve.functions.runs import series_window, with_segment_numbers, summarise_runs
from wattsieve.operators.calendars import days_within
from wattsieve.sources.tables import READING_KEY


def diff_flatline_runs(
    existing_runs: DataFrame,
    nearby_readings: DataFrame,
    calendar_blocks: DataFrame,
    min_run_length: int,
) -> DataFrame:
    """Return the changes to ``existing_runs``: ``hold`` is true if added and false if removed.

    ``nearby_readings`` contains the readings within ``min_run_length`` positions of each change,
    and ``calendar_blocks`` contains their meters' calendars. A run that extends beyond those
    readings must be an existing one, so its other readings are inferred from its value and the
    calendar. This avoids scanning historical readings, even for a meter stuck for years.
    """
    is_in_run = col("reading_date").between(col("run_start"), col("run_end"))
    nearby_days = nearby_readings.select(
        col("meter_id").alias("nearby_meter"), "reading_date"
    )
    affected_runs = existing_runs.join(
        nearby_days, (col("meter_id") == col("nearby_meter")) & is_in_run, "semi"
    )
    inferred = days_within(calendar_blocks, affected_runs, "run_start", "run_end")
    resolved_kwh = coalesce(F.max("consumption_kwh"), F.max("run_kwh"))
    combined = nearby_readings.unionByName(
        inferred, allowMissingColumns=True
    ).repartition("meter_id")
    readings = combined.groupBy(*READING_KEY, "place").agg(
        resolved_kwh.alias("consumption_kwh")
    )

    window = series_window()
    kwh = col("consumption_kwh")
    position = col("place")
    continues_run = (kwh == lag(kwh).over(window)) & (
        position == lag(position).over(window) + 1
    )
    runs = summarise_runs(
        with_segment_numbers(readings, window, continues_run, "run_no")
    )
    current_runs = runs.filter(col("run_length") >= min_run_length).withColumn(
        "hold", lit(True)
    )
    grouped = current_runs.unionByName(
        affected_runs.withColumn("hold", lit(False))
    ).groupBy(runs.columns)
    comparison = grouped.agg(*alias_columns(hold=bool_or("hold"), sides=count("*")))
    return comparison.filter("sides = 1").drop("sides")
