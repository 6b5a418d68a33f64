"""Detect incidents as deviations from a meter's registered profile; no history is required."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    lit,
    log1p,
    size,
    sort_array,
    try_divide,
)

from wattsieve.functions.frames import alias_columns
from wattsieve.functions.ranking import with_percentile_ranks
from wattsieve.functions.runs import with_chain_numbers
from wattsieve.operators.feed import is_late, get_valid_messages
from wattsieve.operators.risk import inspection_list
from wattsieve.operators.synthetic import declared_kwh
from wattsieve.sources.tables import READING_KEY

# A meter's expected daily noise, as a fraction of its base consumption.
RELATIVE_NOISE = 0.1
# Live risk score weights for the score percentile and the log of the incident days.
SCORE_WEIGHT, DURATION_WEIGHT = 0.9, 0.1


def find_deviating_days(
    messages: DataFrame, profiles: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return the meter days on which an on-time message deviates from the declared consumption.

    ``score`` is the maximum deviation in units of the meter's expected noise. It depends only on
    the daily min and max, so resent messages are pre-aggregated to one row before the profile
    join. Meters without a positive declared consumption are excluded.
    """
    kwh = col("consumption_kwh")
    expected = declared_kwh("reading_date")
    deviation = greatest(col("highest") - expected, expected - col("lowest"))
    score = try_divide(deviation, RELATIVE_NOISE * col("base_consumption"))
    return (
        get_valid_messages(messages)
        .filter(~is_late())
        .groupBy(*READING_KEY)
        .agg(*alias_columns(lowest=F.min(kwh), highest=F.max(kwh)))
        .join(profiles.filter("base_consumption > 0"), "meter_id")
        .select(*READING_KEY, score.alias("score"))
        .filter(col("score") > threshold)
    )


def extend_incidents(
    incidents: DataFrame, new_days: DataFrame, gap_days: int = 2
) -> DataFrame:
    """Merge the output of ``find_deviating_days`` into existing incidents.

    A new day may open an incident, extend one or merge two. Each incident tracks its distinct
    ``flagged_dates``, so adding a day is idempotent.
    """
    existing_days = incidents.select(
        "meter_id",
        *alias_columns(reading_date=explode("flagged_dates"), score=col("max_score")),
    )
    dates = sort_array(collect_set("reading_date"))
    return (
        with_chain_numbers(existing_days.unionByName(new_days), gap_days)
        .groupBy("meter_id", "chain_no")
        .agg(
            F.min("reading_date").alias("start_date"),
            F.max("reading_date").alias("end_date"),
            size(dates).cast("long").alias("duration_days"),
            F.max("score").alias("max_score"),
            dates.alias("flagged_dates"),
        )
        .drop("chain_no")
    )


def meter_totals(incidents: DataFrame, sign: int = 1) -> DataFrame:
    """Return each incident's delta to its meter's totals; a ``sign`` of -1 retracts the counts."""
    counts = alias_columns(
        num_incidents=lit(sign), total_incident_days=sign * col("duration_days")
    )
    return incidents.select("meter_id", *counts, "max_score")


def merge_totals(partial_totals: DataFrame) -> DataFrame:
    """Sum the counts per meter and take the max of the other columns, which never decrease."""
    count_columns = ("num_incidents", "total_incident_days")
    totals = {
        name: (F.sum if name in count_columns else F.max)(name)
        for name in partial_totals.columns[1:]
    }
    return partial_totals.groupBy("meter_id").agg(*alias_columns(**totals))


def riskiest_meters(meters: DataFrame, capacity: int = 30) -> DataFrame:
    """Return the top ``capacity`` meters by a weighted mix of max score and incident days."""
    ranked = with_percentile_ranks(meters, {"score_pct": "max_score"}, "meter_id")
    score = SCORE_WEIGHT * col("score_pct") + DURATION_WEIGHT * log1p(
        "total_incident_days"
    )
    return inspection_list(
        ranked.withColumn("risk_score", score), capacity, "risk_score"
    )
