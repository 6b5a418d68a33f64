"""Exactly-once ingestion of CSV reading files from a watched drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from wattsieve.functions.frames import run_concurrently, alias_columns
from wattsieve.operators.feed import first_error_code
from wattsieve.session import session_setting
from wattsieve.sources.csv_files import add_line_numbers, read_lines, parse_lines
from wattsieve.sources.scratch import materialize
from wattsieve.sources.stages import StageStore
from wattsieve.sources.stored import BatchLog
from wattsieve.streaming.running import Trigger, start

LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
ACCEPTED_SCHEMA = """
    file_path string, line_no bigint, meter_id string, reading_date date, consumption_kwh double"""
QUARANTINE_SCHEMA = (
    "file_path string, line_no bigint, line_text string, reject_reason string"
)


def accepted_log(store: StageStore) -> BatchLog:
    """Return the log of valid rows from all ingested files."""
    return BatchLog(store.spark, store.path("dropped_readings"), ACCEPTED_SCHEMA)


def quarantine_log(store: StageStore) -> BatchLog:
    """Return the log of rejected lines, with their raw text and reject reason."""
    return BatchLog(store.spark, store.path("dropped_quarantine"), QUARANTINE_SCHEMA)


def start_drop_folder(
    folder: str, store: StageStore, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that appends each new file's valid rows and quarantines the rest with a reason.

    Files must appear atomically, e.g. by being moved into the folder. Large files are read in splits.
    """
    accepted = accepted_log(store)
    quarantine = quarantine_log(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reason = when(col("is_malformed"), "malformed").otherwise(first_error_code())
        parsed_df = parse_lines(add_line_numbers(batch_df), "file_path")
        validated_df = materialize(parsed_df.withColumn("reject_reason", reason))
        run_concurrently(
            store.spark,
            lambda: accepted.append(
                validated_df.filter("reject_reason is null"), batch_id
            ),
            lambda: quarantine.append(
                validated_df.filter("reject_reason is not null"), batch_id
            ),
        )

    return start(
        read_lines(store.spark.readStream, folder),
        store,
        "drop_folder",
        process_batch,
        trigger,
    )


def summarize_loaded_files(store: StageStore) -> DataFrame:
    """Return malformed, accepted and rejected row counts and accepted kWh per ingested file."""
    accepted_df = accepted_log(store).read()
    quarantined_df = quarantine_log(store).read()
    combined_df = accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
    reason = col("reject_reason")
    return combined_df.groupBy("file_path").agg(
        *alias_columns(
            malformed_lines=count_if(reason == "malformed"),
            accepted_rows=count_if(reason.isNull()),
            rejected_rows=count_if(reason != "malformed"),
            accepted_kwh=coalesce(F.sum("consumption_kwh"), lit(0.0)),
        )
    )


def load_drop_folder(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV files added since the last call and summarize all files ingested so far."""
    store = StageStore(spark, output_dir)
    # Cap listing parallelism; Spark would otherwise launch one listing task per small file.
    with session_setting(
        spark, LISTING_PARALLELISM, str(spark.sparkContext.defaultParallelism)
    ):
        start_drop_folder(folder, store).awaitTermination()
    return summarize_loaded_files(store)
