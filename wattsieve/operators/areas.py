"""Cluster nearby high-risk meters into work areas sized for one crew."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    cos,
    count,
    explode,
    expr,
    floor,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from wattsieve.functions.components import connected_components
from wattsieve.functions.frames import alias_columns
from wattsieve.functions.ranking import with_running_totals, with_row_numbers
from wattsieve.functions.skew import join_lookup
from wattsieve.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0
COORDINATE_COLUMNS = ("latitude", "longitude")


def get_meter_locations(
    register: DataFrame, surveys: DataFrame | None = None
) -> DataFrame:
    """Return each meter's region and latest valid coordinates, preferring surveys to the register."""
    available_cols = [
        name
        for name in ("meter_id", "region_id", *COORDINATE_COLUMNS)
        if name in register.columns
    ]
    sources = register.select(available_cols)
    if surveys is not None:
        sources = sources.unionByName(surveys, allowMissingColumns=True)
    missing_cols = {"location_id", *COORDINATE_COLUMNS} - set(sources.columns)
    sources = sources.withColumns(dict.fromkeys(missing_cols, lit(None).cast("double")))
    is_valid = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    latest = F.max(when(is_valid, struct("location_id", *COORDINATE_COLUMNS)))
    locations = sources.groupBy("meter_id").agg(
        *alias_columns(region_id=F.max("region_id"), latest=latest)
    )
    return locations.select(
        "meter_id", "region_id", "latest.latitude", "latest.longitude"
    )


def _cartesian_coordinates() -> list[Column]:
    """Return Earth-centred Cartesian coordinates in kilometres, which avoid longitude wraparound."""
    lat, lon = map(radians, COORDINATE_COLUMNS)
    axes = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return [EARTH_RADIUS_KM * axis for axis in axes]


def _with_districts(meters: DataFrame, reach_km: float) -> DataFrame:
    """Add ``district``, the connected component of adjacent occupied grid cells containing the meter.

    Cells are cubes with side ``reach_km``. The adjacency join pairs cells rather than meters, so its
    cost does not depend on the number of meters per cell.
    """
    meters = meters.withColumn(
        "node", array(*[floor(axis / reach_km) for axis in _cartesian_coordinates()])
    )
    cells = materialize(meters.select("node").distinct())
    offsets = lit(
        [list(offset) for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)]
    )
    adjacent_cells = transform(
        offsets, lambda offset: zip_with("node", offset, lambda a, b: a + b)
    )
    neighbours = cells.select("node", explode(adjacent_cells).alias("other"))
    edges = neighbours.join(cells.toDF("other"), "other")
    districts = materialize(connected_components(edges))
    joined = join_lookup(meters, districts, ["node"], "meter_id", "left")
    district = coalesce("component", "node").cast("string")
    return joined.withColumn("district", district).drop("component", "node")


def _area_index() -> Column:
    """Return a zero-based area index that buckets a district's meters evenly by ``place``."""
    return expr("(cast(place - 1 as decimal(19)) * areas) div meters")


def _with_area_numbers(meters: DataFrame, crew_capacity: int) -> DataFrame:
    """Add ``area_no`` by splitting each district into strips by longitude, then each strip by latitude."""
    district_key = ["area_basis", "district"]
    ranked_by_longitude = (
        with_running_totals(
            meters, ["longitude", "inspection_rank"], {"place": lit(1)}, district_key
        )
        .withColumnRenamed("place_total", "meters")
        .withColumn("areas", ceil(col("meters") / crew_capacity))
    )
    strips = ranked_by_longitude.withColumn(
        "strip", floor(_area_index() / ceil(sqrt("areas")))
    )
    strip_order = ["strip", "latitude", "inspection_rank"]
    ranked = with_row_numbers(strips.drop("place"), strip_order, "place", district_key)
    return ranked.withColumn("area_no", _area_index())


def assign_crew_areas(
    risky_meters: DataFrame,
    locations: DataFrame,
    crew_capacity: int = 12,
    reach_km: float = 10.0,
) -> DataFrame:
    """Split each district's risky meters into the fewest balanced areas within ``crew_capacity``.

    Meters with coordinates form compact areas that may cross regions (``area_basis`` is
    "coordinates"). The rest are grouped by inspection rank within their region ("region").
    ``area_id`` is the area's best inspection rank, and ``area_radius_km`` is the distance from its
    centroid to its farthest meter.
    """
    if crew_capacity < 1 or reach_km <= 0:
        raise ValueError("crew_capacity and reach_km must be positive")
    risk_cols = ["meter_id", "inspection_rank", "final_risk_score"]
    has_position = col("latitude").isNotNull()
    meters = risky_meters.select(risk_cols).join(locations, "meter_id", "left")
    basis = when(has_position, "coordinates").otherwise("region")
    meters = materialize(
        meters.fillna("unassigned", "region_id").withColumn("area_basis", basis)
    )
    by_region = meters.filter(~has_position).withColumn("district", col("region_id"))
    districts = _with_districts(meters.filter(has_position), reach_km).unionByName(
        by_region
    )

    area_window = Window.partitionBy("area_basis", "district", "area_no")
    centroid_distance = sqrt(
        sum(
            (axis - avg(axis).over(area_window)) ** 2
            for axis in _cartesian_coordinates()
        )
    )
    area_cols = alias_columns(
        area_id=F.min("inspection_rank").over(area_window),
        area_basis=col("area_basis"),
        area_size=count("*").over(area_window),
        area_radius_km=F.max("off_centre").over(area_window),
    )
    numbered = _with_area_numbers(districts, crew_capacity).withColumn(
        "off_centre", centroid_distance
    )
    return numbered.select(*area_cols, *risk_cols, "region_id", *COORDINATE_COLUMNS)
