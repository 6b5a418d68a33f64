"""Build a SparkSession tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site costs several JVM round trips per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch runs the same plans; these two settings let it reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # pandas stores dates as nanosecond timestamps, which Spark otherwise refuses to read.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the session; ``master`` is left to spark-submit unless given.

    In local mode, shuffle partitions default to one per core unless explicitly configured.
    """
    builder = SparkSession.builder.appName("wattsieve").config(
        map={**DEFAULTS, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def limit_batches_by_row_count(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches by row count only, for a block that sends narrow rows to Python.

    With any lower byte limit, Spark recomputes the size of every column in a batch after each row.
    """
    return session_setting(spark, ARROW_BATCH_BYTES, str(2**31 - 1))
