"""Group each meter's nearby candidate days into incidents to reduce alert noise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    median,
    nanvl,
    when,
)

from wattsieve.functions.dates import explode_date_range
from wattsieve.functions.frames import (
    frame_from_values,
    alias_columns,
    require_columns,
    merge_by_key,
)
from wattsieve.functions.runs import with_chain_numbers
from wattsieve.functions.skew import broadcast_if_small
from wattsieve.sources.scratch import materialize
from wattsieve.sources.tables import READING_KEY

HYBRID_COLUMNS = [
    *READING_KEY,
    "hybrid_candidate",
    "anomaly_score",
    "stl_anomaly_score",
]


def cluster_incidents(
    hybrid: DataFrame, gap_days: Column | int = 2, by: Sequence[str] = ("meter_id",)
) -> DataFrame:
    """Sessionize candidate days at most ``gap_days`` apart, returning one row per incident.

    ``duration_days`` counts the candidate days, not the calendar span. An incident is a "drift"
    if its maximum STL score exceeds its maximum rolling score, and a "spike" otherwise.
    """
    require_columns(hybrid, HYBRID_COLUMNS, "the hybrid table")

    def max_or_zero(score):
        return coalesce(F.max(nanvl(score, lit(None))), lit(0.0))

    sessionized = with_chain_numbers(hybrid.filter("hybrid_candidate"), gap_days, by)
    incidents = sessionized.groupBy(*by, "chain_no").agg(
        *alias_columns(
            start_date=F.min("reading_date"),
            end_date=F.max("reading_date"),
            duration_days=count("*"),
            max_rolling_score=max_or_zero("anomaly_score"),
            max_stl_score=max_or_zero("stl_anomaly_score"),
        )
    )
    is_spike = col("max_rolling_score") >= col("max_stl_score")
    signal = when(is_spike, "spike").otherwise("drift")
    return incidents.drop("chain_no").withColumn("dominant_signal", signal)


def summarise_incidents(incidents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count incidents and distinct meters, and compute duration statistics."""
    # Durations are low-cardinality day counts, so the exact median needs little memory.
    durations = incidents.groupBy(*by).agg(
        *alias_columns(
            mean_duration=avg("duration_days"),
            median_duration=median("duration_days"),
            max_duration=F.max("duration_days"),
        )
    )
    counts = incidents.groupBy(*by).agg(
        *alias_columns(
            incident_count=count("*"), meter_count=count_distinct("meter_id")
        )
    )
    return merge_by_key([counts, durations], by)


def gap_sensitivity(hybrid: DataFrame, gaps: Sequence[int] = range(8)) -> DataFrame:
    """Summarise incidents for each gap value, shuffling the candidate days only once."""
    candidates = hybrid.filter("hybrid_candidate").repartition("meter_id")
    candidates_by_gap = candidates.withColumn("gap_days", explode(lit(list(gaps))))
    incidents = cluster_incidents(
        candidates_by_gap, col("gap_days"), ["meter_id", "gap_days"]
    )
    durations = materialize(incidents.select("gap_days", "meter_id", "duration_days"))
    all_gaps = frame_from_values(hybrid.sparkSession, "gap_days", gaps)
    dfs = [all_gaps, summarise_incidents(durations, ["gap_days"])]
    return merge_by_key(dfs, ["gap_days"]).fillna(0, ["incident_count", "meter_count"])


def energy_at_stake(incidents: DataFrame, scored: DataFrame) -> DataFrame:
    """Sum the consumption and STL residuals of all readings in each incident's date range."""
    incident_key = ["meter_id", "start_date", "end_date"]
    reading_date = explode_date_range("start_date", "end_date").alias("reading_date")
    incident_days = materialize(incidents.select(*incident_key, reading_date))
    residual = col("residual")
    return (
        scored.join(broadcast_if_small(incident_days), READING_KEY)
        .groupBy(*incident_key)
        .agg(
            *alias_columns(
                reading_count=count("*"),
                metered_kwh=F.sum("consumption_kwh"),
                excess_kwh=F.sum((F.abs(residual) + residual) / 2),
                shortfall_kwh=F.sum((F.abs(residual) - residual) / 2),
            )
        )
    )
