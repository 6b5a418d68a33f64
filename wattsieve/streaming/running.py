"""Helpers to read the feed as a stream and run ``foreachBatch`` queries that update tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattsieve.sources.files import is_file
from wattsieve.sources.scratch import temporary_tables
from wattsieve.sources.stages import StageStore
from wattsieve.sources.tables import SCHEMAS, table_path

Trigger = Mapping[str, object] | None


def read_feed_stream(spark: SparkSession, data_dir: str, **source_options) -> DataFrame:
    """Read the feed as a file stream. Options such as ``maxBytesPerTrigger`` limit batch size."""
    path = table_path(data_dir, "reading_feed")
    if is_file(spark, path):
        # The file source only accepts directories and globs, so convert a single file to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(SCHEMAS["reading_feed"])
        .options(**source_options)
        .parquet(path)
    )


def start(
    stream: DataFrame,
    store: StageStore,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that checkpoints to the store.

    By default it processes all available data and stops. Pass a trigger such as
    ``{"processingTime": "1 hour"}`` to keep it running.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(store.spark):
            on_batch(batch, batch_id)

    return (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", store.path(f"checkpoints/{name}"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
