"""Jobs that score and rank meters and build inspection worklists for field crews."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattsieve.functions.skew import repartition_for_compute
from wattsieve.operators import areas, dispatch
from wattsieve.operators.quick_ranking import (
    approximate_quick_risk,
    quick_ranking,
    yearly_rankings,
)
from wattsieve.operators.risk import meter_risk, rank_for_inspection
from wattsieve.plans import stages
from wattsieve.plans.shortcuts import RunResults
from wattsieve.settings import RunSettings
from wattsieve.sources.files import exists
from wattsieve.sources.scratch import materialize, temporary_tables
from wattsieve.sources.stages import StageStore
from wattsieve.sources.tables import load_readings, load_table, table_path


def meter_risk_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Write the incidents stage, then compute risk features and the rule-based score from it.

    The score is 0.6 times the percentile of the meter's maximum rolling score, plus 0.3 times the
    percentile of its maximum STL score, plus 0.1 times ln(1 + incident days), so every rank is
    explainable. Writes and returns ``meter_risk``, one row per meter with an incident.
    """
    results = RunResults(spark, data_dir, output_dir, settings)
    results.stage("incidents")
    risk_df = stages.run_meter_risk(results.store, settings)
    results.record("meter_risk")
    return risk_df


def open_incident_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Rank meters using only open incidents, i.e. those not yet inspected.

    A visit with a finding closes the meter's incidents that ended before the visit, which avoids
    repeat inspections. A no-access visit closes none. The stored ``incidents`` table is not
    modified. Writes and returns ``worklist``, one row per meter with an open incident.
    """
    results = RunResults(spark, data_dir, output_dir, settings)
    visits = load_table(spark, data_dir, "field_inspections")
    with temporary_tables(spark):
        last_visits = materialize(dispatch.last_visits(visits))
        open_incidents = dispatch.open_incidents(
            results.stage("incidents"), last_visits
        )
        ranked_df = rank_for_inspection(
            materialize(meter_risk(open_incidents, settings.weights))
        )
        return results.store.write(
            "worklist", last_visits.join(ranked_df, "meter_id", "right")
        )


def quick_meter_ranking(
    spark: SparkSession, data_dir: str, *, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Rank all meters between full runs, using the seasonal median score instead of STL.

    Candidates, incidents and risk follow the same rules as the full run, but no decomposition is
    fitted and no stage is written. Returns one row per meter with an incident.
    """
    return quick_ranking(load_readings(spark, data_dir), settings)


def approx_risk_percentiles(
    spark: SparkSession, data_dir: str, *, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Score meter risk at scale, using approximate percentiles instead of two global rankings.

    Returns the same meters as ``quick_meter_ranking``, without a rank. The percentile error is
    below 0.004, and the percentiles never invert the order of two meters.
    """
    return approximate_quick_risk(load_readings(spark, data_dir), settings).drop(
        "num_incidents"
    )


def yearly_risk_rank_history(
    spark: SparkSession, data_dir: str, *, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Rank meters separately for each past year, to distinguish chronic from one-off risk.

    Each year's quick ranking uses only that year's readings, so later data never changes it.
    Returns one row per year and ranked meter, with the meter's rank in the previous year.
    """
    return yearly_rankings(load_readings(spark, data_dir), settings).select(
        "reading_year",
        "meter_id",
        "final_risk_score",
        "inspection_rank",
        "previous_rank",
    )


def inspection_case_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Write the 30 highest-risk meters with their score components and incidents.

    Each row shows a crew why the meter was selected and which dates to investigate. Writes and
    returns ``inspection_list``, enriched with region and customer type from ``meter_profiles``.
    """
    incidents = RunResults(spark, data_dir, output_dir, settings).incidents()
    profiles = load_table(spark, data_dir, "meter_profiles")
    risk_df = meter_risk(incidents, settings.weights)
    cases = dispatch.build_case_files(
        risk_df, incidents, profiles, weights=settings.weights
    )
    return StageStore(spark, output_dir).write("inspection_list", cases)


def regional_inspection_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Write the ten highest-risk meters per region, partitioned so crews can read just their own.

    The quick ranking scores all meters together, so scores are comparable across regions. Writes
    and returns ``regional_lists``; meters missing from ``meter_profiles`` go under "unassigned".
    """
    store = StageStore(spark, output_dir)
    profiles = load_table(spark, data_dir, "meter_profiles")
    ranking = quick_meter_ranking(spark, data_dir, settings=settings)
    top_meters = dispatch.regional_lists(ranking, profiles)
    # Partition on a copy of region_id, since partition paths can't distinguish "" from null.
    partitioned_df = repartition_for_compute(top_meters, "region_id").withColumn(
        "region", col("region_id")
    )
    return store.write("regional_lists", partitioned_df, ["region"]).drop("region")


def geographic_risk_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: RunSettings = RunSettings(),
    risky_share: float = 0.2,
    crew_capacity: int = 12,
    reach_km: float = 10.0,
) -> DataFrame:
    """Cluster the top ``risky_share`` of ranked meters into areas that one crew can cover.

    A meter's location comes from its latest valid survey in ``meter_locations``, falling back to
    ``meter_profiles`` if available. Meters within ``reach_km`` of each other form a district, which
    is split into compact areas of at most ``crew_capacity`` meters. Meters without a location are
    grouped by region and priority. Returns one row per high-risk meter, with its area's grouping
    basis, size and radius.
    """
    ranking = materialize(quick_meter_ranking(spark, data_dir, settings=settings))
    high_risk_df = ranking.filter(
        col("inspection_rank") <= math.ceil(ranking.count() * risky_share)
    )
    # Read without the declared schema, since the table may have additional location columns.
    profiles = spark.read.parquet(table_path(data_dir, "meter_profiles"))
    has_surveys = exists(spark, table_path(data_dir, "meter_locations"))
    surveys = load_table(spark, data_dir, "meter_locations") if has_surveys else None
    return areas.assign_crew_areas(
        high_risk_df,
        areas.get_meter_locations(profiles, surveys),
        crew_capacity,
        reach_km,
    )
