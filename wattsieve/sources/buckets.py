"""Bucketed Parquet tables, which Spark can join and group on the bucket key without a shuffle.

Spark tracks bucketing only in its catalog, so each read or write registers the directory as an
external table under a unique name and then drops the table. The files remain plain Parquet.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattsieve.sources import files

# Unless this is disabled, a join on a superset of the bucket key still triggers a shuffle.
REQUIRE_ALL_CLUSTER_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"wattsieve_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def is_bucketed(rows: DataFrame) -> bool:
    """Return whether any input file of ``rows`` matches Spark's bucket file naming pattern."""
    return any(re.search(r"_\d{5}\.c\d{3}[^/]*$", path) for path in rows.inputFiles())


def write(rows: DataFrame, path: str, key: str, count: int) -> None:
    """Write ``rows`` into ``count`` buckets, overwriting any existing table at ``path``."""
    location = files.resolve_hadoop_path(rows.sparkSession, path)[1].toString()
    writer = (
        files.safe_overwrite_writer(rows, location)
        .format("parquet")
        .bucketBy(count, key)
    )
    with _temporary_catalog_table(rows.sparkSession) as table_name:
        writer.options(**files.COMPACT_PARQUET_OPTIONS).saveAsTable(table_name)


def read(
    spark: SparkSession, path: str, schema: StructType, key: str, count: int
) -> DataFrame:
    """Read a bucketed table created by ``write`` with the same ``key`` and ``count``."""
    location = (
        files.resolve_hadoop_path(spark, path)[1]
        .toString()
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({key}) INTO {count} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)
