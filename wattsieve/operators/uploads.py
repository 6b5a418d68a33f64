"""Bulk validation and parsing of uploaded datasets whose cells are raw strings.

The data may be heavily skewed towards one upload, meter or even meter day, so no operation here
requires all rows of such a key in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    max_by,
    sequence,
    size,
    struct,
    when,
)

from wattsieve.functions.frames import (
    run_concurrently,
    alias_columns,
    true_condition_names,
)
from wattsieve.functions.parsing import parse_date, parse_flag, parse_number
from wattsieve.functions.quantiles import group_quantiles
from wattsieve.functions.ranking import (
    smallest_values,
    top_n_per_group,
    with_row_numbers,
)
from wattsieve.functions.runs import repartition_by_series, with_run_numbers
from wattsieve.functions.skew import (
    block_index,
    join_in_blocks,
    max_broadcast_rows,
    max_group_rows,
    split_large_groups,
)
from wattsieve.operators import validation
from wattsieve.operators.validation import MAX_EXAMPLES
from wattsieve.settings import ValidationSettings
from wattsieve.sources.scratch import materialize
from wattsieve.sources.tables import READING_KEY

UPLOAD_KEY = ["upload_id"]
ROW_KEY = [*UPLOAD_KEY, "row_no"]
METER_KEY = [*UPLOAD_KEY, "meter_id"]
METER_DAY_KEY = [*UPLOAD_KEY, *READING_KEY]


def with_parsed_cells(upload_rows: DataFrame) -> DataFrame:
    """Add ``reading_date``, ``consumption_kwh`` and ``has_bad_date``."""
    parsed = upload_rows.withColumns(
        {
            "reading_date": parse_date(col("date_text")),
            "consumption_kwh": parse_number(col("kwh_text")),
        }
    )
    has_bad_date = col("date_text").isNotNull() & col("reading_date").isNull()
    return parsed.withColumn("has_bad_date", has_bad_date)


def _materialise_parsed_cells(upload_rows: DataFrame) -> DataFrame:
    """Materialize the keys and parsed columns so later passes don't re-read or re-parse text."""
    parsed = with_parsed_cells(upload_rows)
    return materialize(
        parsed.select(*ROW_KEY, *READING_KEY, "consumption_kwh", "has_bad_date")
    )


def profile_uploads(upload_files: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Return each upload's row and meter counts, date range and ground-truth label flag."""
    stats = (
        with_parsed_cells(upload_rows)
        .groupBy(*UPLOAD_KEY)
        .agg(
            *alias_columns(
                rows=count("*"),
                meters=count_distinct("meter_id"),
                date_min=F.min("reading_date"),
                date_max=F.max("reading_date"),
            )
        )
    )

    def has_column(name):
        return array_position("column_names", name) > 0

    return upload_files.join(stats, UPLOAD_KEY, "left").select(
        *UPLOAD_KEY,
        coalesce("rows", lit(0)).alias("row_count"),
        when(has_column("meter_id"), coalesce("meters", lit(0))).alias("meter_count"),
        "date_min",
        "date_max",
        has_column("generated_anomaly").alias("has_generated_anomaly"),
    )


def preview_uploads(upload_rows: DataFrame, num_rows: int = 50) -> DataFrame:
    """Return the first ``num_rows`` rows of each upload, with unparsable dates as null."""
    preview = with_parsed_cells(
        top_n_per_group(upload_rows, UPLOAD_KEY, ["row_no"], num_rows)
    )
    return preview.select(*ROW_KEY, *READING_KEY, "kwh_text")


def check_headers(upload_files: DataFrame) -> DataFrame:
    """Return each upload's missing required columns and unknown columns."""
    missing = validation.missing_columns()
    extra = validation.extra_columns()
    result_cols = alias_columns(
        missing_columns=missing, extra_columns=extra, is_blocked=size(missing) > 0
    )
    return upload_files.select(*UPLOAD_KEY, *result_cols)


def count_value_errors(upload_rows: DataFrame) -> DataFrame:
    """Count invalid cells by error type per upload. Null dates are counted but non-blocking."""
    error_counts = {
        code: count_if(condition)
        for code, condition in validation.cell_error_conditions().items()
    }
    return (
        with_parsed_cells(upload_rows)
        .groupBy(*UPLOAD_KEY)
        .agg(
            *alias_columns(
                row_count=count("*"),
                null_meter_ids=error_counts["null_meter_id"],
                null_dates=count_if(col("date_text").isNull()),
                bad_dates=error_counts["bad_date"],
                bad_numbers=error_counts["bad_consumption"],
                negative_values=error_counts["negative_consumption"],
                is_blocked=greatest(*error_counts.values()) > 0,
            )
        )
    )


def find_duplicate_keys(upload_rows: DataFrame) -> DataFrame:
    """Return counts, conflicts and example row numbers for uploads with duplicate meter days."""
    parsed = _materialise_parsed_cells(upload_rows).filter(
        col("meter_id").isNotNull() & ~col("has_bad_date")
    )
    has_conflict = F.min("consumption_kwh") < F.max("consumption_kwh")
    key_stats = parsed.groupBy(*METER_DAY_KEY).agg(
        *alias_columns(copies=count("*"), conflict=has_conflict)
    )
    counts = (
        key_stats.filter("copies > 1")
        .groupBy(*UPLOAD_KEY)
        .agg(
            *alias_columns(
                duplicate_keys=count("*"),
                duplicate_rows=F.sum("copies"),
                conflicting_keys=count_if("conflict"),
            )
        )
    )
    first_rows = top_n_per_group(parsed, METER_DAY_KEY, ["row_no"], MAX_EXAMPLES)
    candidates = first_rows.withColumn(
        "copies", count("*").over(Window.partitionBy(*METER_DAY_KEY))
    )
    examples = smallest_values(
        candidates.filter("copies > 1"),
        UPLOAD_KEY,
        "row_no",
        MAX_EXAMPLES,
        "example_row_nos",
    )
    return counts.join(examples, UPLOAD_KEY)


def _meter_coverage(parsed: DataFrame) -> DataFrame:
    meter_days = parsed.select(*METER_DAY_KEY).distinct()
    return meter_days.groupBy(*METER_KEY).agg(
        *alias_columns(**validation.coverage_aggregates())
    )


def _find_stuck_meters(
    small_groups: DataFrame, large_groups: DataFrame | None, run_length: int
) -> DataFrame:
    """Find meters with at least ``run_length`` consecutive equal values, counting duplicate dates.

    A meter too large for one task is split into overlapping chunks, so that every run of that
    length is fully contained in at least one chunk.
    """
    order = [asc_nulls_last("reading_date"), "row_no"]
    chunks = small_groups.withColumn("piece", lit(0).cast("long"))
    if large_groups is not None:
        chunk_size = max(max_group_rows(small_groups.sparkSession), run_length)
        first_chunk, last_chunk = (
            floor((col("place") + offset) / chunk_size)
            for offset in (0, run_length - 1)
        )
        indexed = with_row_numbers(large_groups, order, "place", METER_KEY)
        exploded = indexed.withColumn(
            "piece", explode(sequence(first_chunk, last_chunk))
        )
        chunks = chunks.unionByName(exploded.drop("place"))
    chunks = repartition_by_series(chunks, [*METER_KEY, "piece"])
    runs = with_run_numbers(
        chunks, Window.partitionBy(*METER_KEY, "piece").orderBy(*order)
    )
    length = count("consumption_kwh").alias("length")
    lengths = runs.groupBy(*METER_KEY, "piece", "run_no").agg(length)
    return lengths.filter(col("length") >= run_length).select(*METER_KEY).distinct()


def find_meter_issues(
    upload_rows: DataFrame, settings: ValidationSettings = ValidationSettings()
) -> DataFrame:
    """Count short-history, sparse and stuck meters per upload and issue, with example ids."""
    parsed = _materialise_parsed_cells(upload_rows.filter(col("meter_id").isNotNull()))
    small_groups, large_groups = split_large_groups(parsed, METER_KEY)
    # Duplicate dates are rare, so deduplicating before the shuffle would only waste task memory.
    coverage = _meter_coverage(repartition_by_series(small_groups, METER_KEY))
    if large_groups is not None:
        coverage = coverage.unionByName(_meter_coverage(large_groups))
    codes = explode(
        true_condition_names(validation.history_issue_conditions(settings))
    ).alias("issue_code")
    stuck_meters = _find_stuck_meters(small_groups, large_groups, settings.flatline_run)
    stuck_meters = stuck_meters.withColumn("issue_code", lit("flatline"))
    issues = materialize(coverage.select(*METER_KEY, codes).unionByName(stuck_meters))

    by = [*UPLOAD_KEY, "issue_code"]
    counts = issues.groupBy(*by).agg(count("*").alias("meter_count"))
    return counts.join(
        smallest_values(issues, by, "meter_id", MAX_EXAMPLES, "example_meters"), by
    )


def upload_reports(
    upload_files: DataFrame,
    upload_rows: DataFrame,
    settings: ValidationSettings = ValidationSettings(),
) -> DataFrame:
    """Build the full validation report for each upload."""
    example = validation.format_example(
        format_string("row %d", "row_no"), col("row_no")
    )
    parsed = _materialise_parsed_cells(upload_rows).withColumn("example", example)
    meter_results, quantiles = run_concurrently(
        parsed.sparkSession,
        lambda: materialize(validation.validate_meters(parsed, UPLOAD_KEY, settings)),
        lambda: group_quantiles(
            parsed, UPLOAD_KEY, "consumption_kwh", validation.SCALE_QUANTILES
        ),
    )
    headers = upload_files.select(*UPLOAD_KEY, "column_names")
    return validation.build_reports(
        headers, parsed, meter_results, quantiles, UPLOAD_KEY, settings
    )


def upload_verdicts(
    upload_files: DataFrame,
    upload_rows: DataFrame,
    settings: ValidationSettings = ValidationSettings(),
) -> DataFrame:
    """Add ``dataset_valid`` and ``reason`` to ``upload_files``. Cheaper than the full report."""
    meter_results = validation.validate_meters(
        with_parsed_cells(upload_rows), UPLOAD_KEY, settings
    )
    return validation.verdicts(upload_files, meter_results, UPLOAD_KEY)


def _with_reject_reason(upload_rows: DataFrame) -> DataFrame:
    error_conditions = {
        **validation.cell_error_conditions(),
        "bad_date": col("reading_date").isNull(),
    }
    first_error_code = coalesce(
        *[when(condition, code) for code, condition in error_conditions.items()]
    )
    parsed = with_parsed_cells(upload_rows).drop("has_bad_date")
    return parsed.withColumn("reject_reason", first_error_code)


def accepted_rows(upload_rows: DataFrame) -> DataFrame:
    """Return typed readings, deduplicated to the last valid row per upload, meter and day."""
    values = struct(
        "row_no",
        "consumption_kwh",
        "region_id",
        "customer_type",
        parse_number(col("temperature_text")).alias("temperature_c"),
        parse_flag(col("holiday_text")).alias("is_holiday"),
        "data_source",
        parse_flag(col("anomaly_text")).alias("generated_anomaly"),
    )
    valid_rows = _with_reject_reason(upload_rows).filter(col("reject_reason").isNull())
    deduplicated = valid_rows.groupBy(*METER_DAY_KEY).agg(
        max_by(values, "row_no").alias("last")
    )
    return deduplicated.select(*METER_DAY_KEY, "last.*")


def rejected_rows(upload_rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return rows not in ``accepted``, with raw cells, parsed values and ``reject_reason``."""
    rejected = _with_reject_reason(
        upload_rows.join(accepted.select(*ROW_KEY), ROW_KEY, "anti")
    )
    return rejected.fillna("superseded", ["reject_reason"])


def get_upload_readings(uploads: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Return the given uploads' readings that have a valid date, with the upload id and time."""
    upload_times = uploads.select(*UPLOAD_KEY, "uploaded_at")
    if upload_times.count() <= max_broadcast_rows(upload_times.sparkSession):
        joined = upload_rows.join(broadcast(upload_times), UPLOAD_KEY)
    else:
        joined = join_in_blocks(
            upload_rows, upload_times, UPLOAD_KEY, block_index("row_no")
        )
    readings = with_parsed_cells(joined).filter(col("reading_date").isNotNull())
    return readings.select(*READING_KEY, "consumption_kwh", *UPLOAD_KEY, "uploaded_at")
