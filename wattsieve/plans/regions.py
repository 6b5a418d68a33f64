"""Jobs that analyse anomalies across meters in the same region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattsieve.operators.baselines import find_peer_outliers
from wattsieve.operators.coincidence import find_linked_groups, region_wide_days
from wattsieve.operators.rolling import rolling_zscore
from wattsieve.settings import RunSettings
from wattsieve.sources.tables import load_readings


def regional_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a meter deviates from its regional peers.

    Peers share weather and outages, so a deviation from them is meter-specific. Each reading is
    normalised by its meter's median and compared with the region's other readings for that day.
    Returns readings with at least five peers and an absolute robust z-score above 3.5.
    """
    return find_peer_outliers(load_readings(spark, data_dir, "region_id"))


def region_wide_anomaly_days(
    spark: SparkSession, data_dir: str, *, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Find days with region-wide anomalies, such as outages and data faults.

    These need no per-meter inspection. Returns one row per region and day on which the rolling
    detector flags at least three meters and at least 25% of the reporting meters.
    """
    readings = load_readings(spark, data_dir, "region_id")
    return region_wide_days(rolling_zscore(readings, settings.rolling))


def linked_meter_groups(
    spark: SparkSession, data_dir: str, *, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Group meters that are repeatedly flagged on the same days, for joint inspection.

    Two meters are linked if the rolling detector flags both in the same region on six or more days.
    Groups are the connected components of these links. Returns one row per linked meter; the group
    ID is the smallest meter ID in the group.
    """
    readings = load_readings(spark, data_dir, "region_id")
    return find_linked_groups(rolling_zscore(readings, settings.rolling))
