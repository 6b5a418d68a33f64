"""Tests for crew area assignment, with and without coordinates."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import (
    make_arrow_table,
    simulate_large_cluster,
    make_df,
    collect_sorted,
    write_tables,
)
from tests.test_worked_examples import make_spike_series
from wattsieve.cli import main
from wattsieve.operators.areas import assign_crew_areas, get_meter_locations
from wattsieve.plans import rankings
from wattsieve.sources.stages import StageStore
from wattsieve.sources.tables import SCHEMAS

RISKY_METERS_SCHEMA = "meter_id string, inspection_rank long, final_risk_score double"
LOCATIONS_SCHEMA = (
    "meter_id string, region_id string, latitude double, longitude double"
)


def build_crew_areas(spark, locations, capacity, ranks=None):
    ranks = ranks or range(1, len(locations) + 1)
    risky_df = make_df(
        spark,
        [(row[0], rank, 1.0) for row, rank in zip(locations, ranks)],
        RISKY_METERS_SCHEMA,
    )
    return assign_crew_areas(
        risky_df, make_df(spark, locations, LOCATIONS_SCHEMA), capacity
    )


def test_region_is_split_evenly_by_rank_without_coordinates(spark):
    locations = [(f"M{n}", "R") for n in range(1, 8)] + [("M8", None)]
    areas_df = build_crew_areas(spark, locations, 3)
    assert collect_sorted(areas_df, "inspection_rank", "area_id", "area_size") == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 2),
        (5, 4, 2),
        (6, 6, 2),
        (7, 6, 2),
        (8, 8, 1),
    ]
    assert set(
        collect_sorted(areas_df, "area_basis", "region_id", "area_radius_km")
    ) == {("region", "R", None), ("region", "unassigned", None)}


def test_areas_are_compact_and_span_regions_with_coordinates(spark):
    grid = [
        (f"M{x}{y}", f"R{x % 2}", y / 16, x / 16) for x in range(6) for y in range(6)
    ]
    with simulate_large_cluster(spark):
        by_area = build_crew_areas(
            spark, grid, 4, [n * 7 % 36 for n in range(36)]
        ).groupBy("area_id")
        extents = [F.max(axis) - F.min(axis) for axis in ("latitude", "longitude")]
        sizes_df = by_area.agg(count("*"), *extents).drop("area_id")
        assert collect_sorted(sizes_df) == [(4, 1 / 16, 1 / 16)] * 9


def test_areas_separate_distant_meters_but_span_the_antimeridian(spark):
    locations = [
        ("east", "R", 0.0, 179.99),
        ("west", "R", 0.0, -179.99),
        ("far", "R", 0.0, 179.0),
    ]
    actual = collect_sorted(
        build_crew_areas(spark, locations, 12), "meter_id", "area_id", "area_radius_km"
    )
    # A hundredth of a degree along the equator is 1.112 km.
    expected_radius = pytest.approx(1.112, abs=1e-3)
    assert actual == [
        ("east", 1, expected_radius),
        ("far", 3, 0.0),
        ("west", 1, expected_radius),
    ]


def test_latest_valid_survey_overrides_profile_location(spark):
    profiles_df = make_df(
        spark,
        [("a", "R", 9.0, 9.0), ("b", "R", 8.0, 8.0), ("c", "R", 7.0, None)],
        LOCATIONS_SCHEMA,
    )
    surveys = [(1, "a", 1.0, 1.0), (2, "a", 2.0, 2.0), (3, "a", float("nan"), 3.0)]
    surveys += [(4, "a", 91.0, 4.0), (5, "b", None, 5.0), (6, "C", 6.0, 6.0)]
    assert collect_sorted(
        get_meter_locations(
            profiles_df, make_df(spark, surveys, SCHEMAS["meter_locations"])
        )
    ) == [
        ("C", None, 6.0, 6.0),
        ("a", "R", 2.0, 2.0),
        ("b", "R", 8.0, 8.0),
        ("c", "R", None, None),
    ]


def test_job_accepts_crew_capacity_and_reports_area_basis(spark, tmp_path):
    readings = [row for meter in "abcde" for row in make_spike_series(meter, 1)]
    surveys = [(1, "c", 50.0, 8.02), (2, "d", 50.0, 8.03)]
    data_dir = write_tables(
        tmp_path / "data", consumption_daily=readings, meter_locations=surveys
    )
    profiles = [("a", "R", 50.0, 8.0), ("b", "S", 50.0, 8.01), ("c", "R"), ("e", "R")]
    pq.write_table(
        make_arrow_table(profiles, LOCATIONS_SCHEMA),
        f"{data_dir}/meter_profiles.parquet",
    )
    command = ["job", "geographic_risk_clusters", data_dir, str(tmp_path)]
    assert main([*command, "--set", "crews=2"]) == 1
    assert main([*command, "--set", "crew_capacity=2", "--set", "risky_share=1"]) == 0
    areas_df = StageStore(spark, tmp_path).read("results/geographic_risk_clusters")
    assert collect_sorted(
        areas_df, "meter_id", "area_id", "area_basis", "area_size"
    ) == [
        ("a", 1, "coordinates", 2),
        ("b", 1, "coordinates", 2),
        ("c", 3, "coordinates", 2),
        ("d", 3, "coordinates", 2),
        ("e", 5, "region", 1),
    ]


def test_crew_areas_cover_top_risk_quintile(spark, awkward):
    ranked = collect_sorted(
        rankings.quick_meter_ranking(spark, awkward), "inspection_rank", "meter_id"
    )
    areas_df = rankings.geographic_risk_clusters(spark, awkward)
    assert (
        collect_sorted(areas_df, "inspection_rank", "meter_id")
        == ranked[: -(-len(ranked) // 5)]
    )
