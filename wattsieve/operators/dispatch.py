"""Dispatch outputs for inspection crews: case files, regional lists and open incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from wattsieve.functions.frames import alias_columns
from wattsieve.functions.ranking import top_n_per_group
from wattsieve.functions.skew import broadcast_if_small
from wattsieve.operators.risk import inspection_list, risk_score_terms
from wattsieve.settings import RiskWeights
from wattsieve.sources.scratch import materialize


def build_case_files(
    risk: DataFrame,
    incidents: DataFrame,
    profiles: DataFrame,
    capacity: int = 30,
    weights: RiskWeights = RiskWeights(),
) -> DataFrame:
    """Return the highest-risk meters with their score components and incident timelines."""
    top_meters = materialize(inspection_list(risk, capacity))
    top_meter_ids = broadcast_if_small(top_meters.select("meter_id"), capacity)
    timeline = sort_array(collect_list(struct("start_date", "dominant_signal")))
    matched_incidents = incidents.join(top_meter_ids, "meter_id")
    timelines = matched_incidents.groupBy("meter_id").agg(timeline.alias("timeline"))
    return (
        top_meters.join(timelines, "meter_id")
        .join(profiles.join(top_meter_ids, "meter_id"), "meter_id", "left")
        .select(
            "inspection_rank",
            "meter_id",
            "region_id",
            "customer_type",
            "final_risk_score",
            *alias_columns(
                **risk_score_terms(weights),
                incident_starts=col("timeline.start_date"),
                incident_signals=col("timeline.dominant_signal"),
            ),
        )
    )


def _with_region(ranking: DataFrame, profiles: DataFrame) -> DataFrame:
    return ranking.join(profiles, "meter_id", "left").fillna(
        "unassigned", ["region_id"]
    )


def regional_lists(
    ranking: DataFrame, profiles: DataFrame, per_region: int = 10
) -> DataFrame:
    """Return each region's highest-risk meters, grouping unregistered meters under "unassigned"."""
    with_regions = _with_region(ranking, profiles)
    top_meters = top_n_per_group(
        with_regions, ["region_id"], ["inspection_rank"], per_region, "region_rank"
    )
    return top_meters.select(
        "region_id", "region_rank", "meter_id", "inspection_rank", "final_risk_score"
    )


def last_visits(inspections: DataFrame) -> DataFrame:
    """Return each meter's ``last_visit``, ignoring visits without a finding (no access)."""
    completed = inspections.dropna(subset=["meter_id", "finding"])
    return completed.groupBy("meter_id").agg(F.max("inspected_on").alias("last_visit"))


def open_incidents(incidents: DataFrame, visits: DataFrame) -> DataFrame:
    """Return incidents that end on or after their meter's ``last_visit``, or whose meter has none."""
    is_open = col("last_visit").isNull() | (col("end_date") >= col("last_visit"))
    return incidents.join(visits, "meter_id", "left").filter(is_open).drop("last_visit")
