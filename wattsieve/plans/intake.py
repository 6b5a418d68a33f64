"""Jobs that validate uploaded datasets and CSV files, and load the valid data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wattsieve.errors import DatasetRejectedError, SchemaViolationError, WattsieveError
from wattsieve.functions.frames import run_concurrently
from wattsieve.operators import uploads
from wattsieve.operators.feed import newest_readings
from wattsieve.operators.strict_schema import upload_violations
from wattsieve.operators.validation import flatten_reports
from wattsieve.settings import ValidationSettings, RunSettings
from wattsieve.sources.csv_files import parse_lines
from wattsieve.sources.files import safe_overwrite_writer
from wattsieve.sources.scratch import materialize
from wattsieve.sources.stages import StageStore
from wattsieve.sources.stored import MonthlyTable, StoredTable
from wattsieve.sources.tables import READING_KEY, load_table

log = logging.getLogger(__name__)

UPLOAD_ORDER = ("uploaded_at", "upload_id")


def _read_upload_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "upload_files"), load_table(
        spark, data_dir, "upload_rows"
    )


def _raise_or_warn(
    rejected: DataFrame, reason: str, error_cls: type[WattsieveError], strict: bool
) -> None:
    """Log a warning if any upload was rejected, or raise ``error_cls`` instead if ``strict``."""
    count, example_id = rejected.agg(F.count("*"), F.min("upload_id")).first()
    message = f"{count} uploads {reason}, such as upload {example_id}"
    if count and strict:
        raise error_cls(message)
    if count:
        log.warning(message)


def validate_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
    strict: bool = False,
) -> DataFrame:
    """Validate each upload for scoring and write the reports as JSON Lines.

    Checks the header, cell values, duplicate meter-day keys and history length, in that order, and
    reports the first failure as ``reason``. Unknown columns, sparse or flatlined meters and an
    implausible scale only produce warnings. Returns one row per upload; ``upload_reports`` also
    contains each issue's count and up to five examples.

    With ``strict``, a rejected upload raises ``DatasetRejectedError`` after the reports are saved.
    """
    reports = materialize(
        uploads.upload_reports(*_read_upload_tables(spark, data_dir), settings.gate)
    )
    report_path = StageStore(spark, output_dir).path("upload_reports")
    safe_overwrite_writer(reports, report_path).format("json").option(
        "ignoreNullFields", False
    ).save()
    _raise_or_warn(
        reports.filter("not dataset_valid"), "are blocked", DatasetRejectedError, strict
    )
    return flatten_reports(reports)


def strict_schema_check(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count violations of the strict reading schema per upload and rule.

    In addition to standard validation, the strict schema requires a region, a known customer type
    and data source, well-formed optional values and no extra columns. Every row is checked. Returns
    one row per upload.

    With ``strict``, an upload that doesn't conform raises ``SchemaViolationError``.
    """
    violations = materialize(upload_violations(*_read_upload_tables(spark, data_dir)))
    _raise_or_warn(
        violations.filter("not conforms"),
        "break the strict schema",
        SchemaViolationError,
        strict,
    )
    return violations


def upload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each upload before validation: size, meters, dates and presence of ground truth.

    Returns one row per upload, valid or not. Unparseable dates are excluded from the date range,
    and the meter count is null if the header has no ``meter_id``.
    """
    return uploads.profile_uploads(*_read_upload_tables(spark, data_dir))


def upload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows of every upload, with dates parsed leniently.

    Invalid and duplicate rows are included so the uploader can see how the file was parsed.
    Unparseable dates are returned as null.
    """
    return uploads.preview_uploads(load_table(spark, data_dir, "upload_rows"))


def upload_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required columns and unknown columns in each upload.

    Only headers are read, which makes this the cheapest first check. Names are compared exactly, so
    "DATE" is unknown. Returns one row per upload.
    """
    return uploads.check_headers(load_table(spark, data_dir, "upload_files"))


def upload_value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each upload's invalid values by error type, so they can all be fixed at once.

    Returns one row per non-empty upload. A row may count toward several error types, and every
    error except a missing date sets ``is_blocked``.
    """
    return uploads.count_value_errors(load_table(spark, data_dir, "upload_rows"))


def upload_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report uploads that contain duplicate meter-day keys, with examples.

    Returns one row per affected upload, with counts of duplicate keys, their rows and keys with
    conflicting values, plus the first five row numbers involved.
    """
    return uploads.find_duplicate_keys(load_table(spark, data_dir, "upload_rows"))


def upload_issue_examples(
    spark: SparkSession, data_dir: str, *, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Count each upload's meters with short, sparse or flatlined histories.

    A history is short with fewer than 30 dates, sparse if over half its days are missing, and
    flatlined with 14 consecutive equal values. Unlike ``validate_uploads``, this also checks
    uploads that fail earlier validation. Returns one row per upload and issue found, with up to
    five example meters.
    """
    return uploads.find_meter_issues(
        load_table(spark, data_dir, "upload_rows"), settings.gate
    )


def coerce_upload_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast uploaded rows to typed readings and quarantine invalid rows with a reason.

    A row is rejected for a missing meter ID, an invalid date, an invalid or negative number, or
    because a later row has the same meter and day. Writes ``accepted_upload_rows``, and
    ``quarantined_upload_rows`` with the raw values. Returns every row with its parsed values and
    its ``reject_reason``, if any.
    """
    store = StageStore(spark, output_dir)
    rows = load_table(spark, data_dir, "upload_rows")
    accepted = store.write("accepted_upload_rows", uploads.accepted_rows(rows))
    rejected = store.write(
        "quarantined_upload_rows", uploads.rejected_rows(rows, accepted)
    )
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        *uploads.ROW_KEY, *READING_KEY, "consumption_kwh", "reject_reason"
    )


def load_uploads(
    store: StageStore,
    upload_files: DataFrame,
    upload_rows: DataFrame,
    settings: ValidationSettings = ValidationSettings(),
) -> DataFrame:
    """Upsert a batch of uploads into the stored readings and record the rejected uploads.

    Each stored reading tracks its source upload, so batches can arrive out of order or be replayed.
    """
    validation_results = materialize(
        uploads.upload_verdicts(upload_files, upload_rows, settings)
    )

    rejected = validation_results.filter("not dataset_valid").drop(
        "dataset_valid", "column_names"
    )
    rejected_table = StoredTable(
        store.spark, store.path("blocked_uploads"), rejected.schema
    )
    rejected_table.replace(
        rejected_table.read()
        .join(validation_results, "upload_id", "anti")
        .unionByName(rejected)
    )

    incoming = uploads.get_upload_readings(
        validation_results.filter("dataset_valid"), upload_rows
    )
    table = MonthlyTable(store.spark, store.path("uploaded_readings"), incoming.schema)
    table.merge(
        materialize(incoming),
        lambda stored, new: newest_readings(stored.unionByName(new), UPLOAD_ORDER),
    )
    return table.read()


def load_valid_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Upsert valid uploads into one readings table, keeping the latest value per key.

    Rejected uploads are skipped entirely and recorded in ``blocked_uploads``. Updates and returns
    ``uploaded_readings``: one row per meter and day, with its source upload ID.
    """
    loaded = load_uploads(
        StageStore(spark, output_dir),
        *_read_upload_tables(spark, data_dir),
        settings.gate,
    )
    return loaded.drop("uploaded_at")


def parse_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse CSV files with differing headers into one typed table and quarantine malformed lines.

    Each line is parsed using its own file's header, so column order may vary. Writes
    ``csv_readings``, and ``malformed_csv_lines`` with the raw text of lines with invalid quoting or
    the wrong field count. Returns one row per line, excluding headers and empty lines.
    """
    store = StageStore(spark, output_dir)
    is_malformed = col("is_malformed")
    parsed = parse_lines(load_table(spark, data_dir, "csv_lines"))
    parsed = materialize(
        parsed.withColumn("line_text", when(is_malformed, col("line_text")))
    )
    raw_lines = parsed.drop(*READING_KEY, "consumption_kwh")
    readings, malformed = run_concurrently(
        spark,
        lambda: store.write(
            "csv_readings", parsed.filter(~is_malformed).drop("line_text")
        ),
        lambda: store.write("malformed_csv_lines", raw_lines.filter(is_malformed)),
    )
    return readings.unionByName(malformed.drop("line_text"), allowMissingColumns=True)
