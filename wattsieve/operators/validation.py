"""Dataset validation: decide whether a dataset can be scored and report its data quality issues.

Checks are grouped into four levels: header, cell values, duplicate keys and history length. The
first failing level is the rejection reason. Later levels are not reported, because their issues
would only be side effects of the first failure.

The same code validates one dataset or many at once; ``by`` lists the columns that identify a
dataset. The input is parsed rows with ``meter_id``, ``reading_date``, ``consumption_kwh``,
``has_bad_date`` and ``example``, which locates the row in its source. Rows from a CSV file also
have ``is_malformed``, which flags lines that don't match the header.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    datediff,
    explode,
    get,
    greatest,
    lag,
    lead,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from wattsieve.errors import DatasetRejectedError
from wattsieve.functions.frames import (
    run_concurrently,
    alias_columns,
    true_condition_names,
    single_row_frame,
    merge_by_key,
)
from wattsieve.functions.quantiles import exact_quantiles
from wattsieve.functions.ranking import smallest_values
from wattsieve.functions.runs import series_window, repartition_by_series
from wattsieve.functions.skew import split_large_groups
from wattsieve.settings import ValidationSettings
from wattsieve.sources.readings import CORRUPT_RECORD_COLUMN, typed_columns
from wattsieve.sources.scratch import materialize
from wattsieve.sources.tables import OPTIONAL_COLUMNS, REQUIRED_COLUMNS

MAX_EXAMPLES = 5
SCALE_QUANTILES = {"p50_kwh": 0.50, "p99_kwh": 0.99}
REJECT_REASONS = (
    "missing_required_columns",
    "blocking_type_or_parse_errors",
    "duplicate_keys",
    "insufficient_history",
)


class Check(NamedTuple):
    """A validation check, reported only if the dataset has passed ``after_levels`` levels."""

    code: str
    after_levels: int
    message: str


BLOCKING_CHECKS = (
    Check("missing_required_columns", 0, "required columns are missing"),
    Check(
        "malformed_line",
        1,
        "lines don't fit the header; quoted line breaks need multi_line",
    ),
    Check("null_meter_id", 1, "rows have no meter id"),
    Check("bad_date", 1, "rows have a date that can't be read"),
    Check("bad_consumption", 1, "rows have no finite consumption"),
    Check("negative_consumption", 1, "rows have a negative consumption"),
    Check("duplicate_keys", 2, "rows share their meter and date with another row"),
    Check("insufficient_history", 3, "meters have fewer than {min_days} dates"),
)
WARNING_CHECKS = (
    Check("extra_columns", 1, "columns are unknown and play no part"),
    Check("sparse_meters", 3, "meters lack over {max_missing_ratio:.0%} of their days"),
    Check(
        "flatline",
        4,
        "meters may be stuck: {flatline_run} or more equal readings in a row",
    ),
    Check(
        "high_scale",
        4,
        "the 99th percentile is above {max_p99_kwh:g}; is it {unit_hint}?",
    ),
    Check("low_scale", 4, "the median is below {min_p50_kwh:g}; is it {unit_hint}?"),
)
ROW_CHECKS = tuple(check.code for check in BLOCKING_CHECKS if check.after_levels == 1)
METER_CHECKS = ("insufficient_history", "sparse_meters", "flatline")
# Counts and date ranges are only meaningful once the header, cell and key checks pass.
SUMMARY_AFTER_LEVELS = 3


def missing_columns(required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return the required columns that are missing from ``column_names``."""
    return array_except(lit(list(required)), "column_names")


def extra_columns() -> Column:
    """Return the unknown columns in ``column_names``, preserving header order and duplicates."""
    return F.filter(
        "column_names", lambda name: ~name.isin(*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
    )


def cell_error_conditions() -> dict[str, Column]:
    """Return the blocking error conditions for a row. A date may be null, but not malformed."""
    return {
        "null_meter_id": col("meter_id").isNull(),
        "bad_date": col("has_bad_date"),
        "bad_consumption": col("consumption_kwh").isNull(),
        "negative_consumption": col("consumption_kwh") < 0,
    }


def _row_error_conditions(parsed_rows: DataFrame) -> dict[str, Column]:
    """Extend ``cell_error_conditions`` so that a malformed line is reported only as malformed."""
    is_malformed = (
        col("is_malformed") if "is_malformed" in parsed_rows.columns else lit(False)
    )
    cell_errors = {
        code: condition & ~is_malformed
        for code, condition in cell_error_conditions().items()
    }
    return {"malformed_line": is_malformed, **cell_errors}


def coverage_aggregates() -> dict[str, Column]:
    """Return aggregates for a meter's history length and completeness. Assumes one row per date."""
    first_date = F.min("reading_date")
    last_date = F.max("reading_date")
    observed_days = count("reading_date")
    span_days = datediff(last_date, first_date).cast("long") + 1
    return {
        "first_date": first_date,
        "last_date": last_date,
        "observed_days": observed_days,
        "span_days": span_days,
        "missing_ratio": (span_days - observed_days) / span_days,
    }


def history_issue_conditions(settings: ValidationSettings) -> dict[str, Column]:
    """Return the conditions for short or sparse history, based on ``coverage_aggregates``."""
    return {
        "insufficient_history": col("observed_days") < settings.min_days,
        "sparse_meters": col("missing_ratio") > settings.max_missing_ratio,
    }


def _preaggregate_large_meters(
    parsed_rows: DataFrame, meter_key: Sequence[str]
) -> DataFrame:
    """Add row and error counts, pre-aggregating by date any meter too large for one task."""
    count_conditions = {"row_count": lit(True), **_row_error_conditions(parsed_rows)}
    with_counts = parsed_rows.select(
        *meter_key,
        "reading_date",
        "consumption_kwh",
        *[
            condition.cast("long").alias(name)
            for name, condition in count_conditions.items()
        ],
    )
    small_groups, large_groups = split_large_groups(with_counts, meter_key)
    if large_groups is None:
        return small_groups
    daily = large_groups.groupBy(*meter_key, "reading_date").agg(
        F.min("consumption_kwh"), *map(F.sum, count_conditions)
    )
    return small_groups.union(daily)


def validate_meters(
    parsed_rows: DataFrame, by: Sequence[str], settings: ValidationSettings
) -> DataFrame:
    """Return each meter's row count, date coverage and failure count per row or meter check.

    History and flatline metrics are only valid for meters without duplicate dates, and are only
    reported for those meters.
    """
    meter_key = [*by, "meter_id"]
    window = series_window(meter_key)
    date_key = struct("reading_date")
    kwh = col("consumption_kwh")
    row_number = F.row_number().over(window)
    readings = repartition_by_series(
        _preaggregate_large_meters(parsed_rows, meter_key), meter_key
    ).withColumns(
        {
            "place": row_number,
            "run_start": when(kwh == lag(kwh).over(window), None).otherwise(row_number),
            "follows_twin": date_key.eqNullSafe(lag(date_key).over(window)),
            "has_twin": date_key.eqNullSafe(lead(date_key).over(window))
            | (col("row_count") > 1),
        }
    )
    run_start = F.max("run_start").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    readings = readings.withColumn("run", col("place") - run_start + 1)

    duplicates_previous = col("follows_twin")
    has_duplicate = col("has_twin")
    key_text = concat_ws(" ", "meter_id", col("reading_date").cast("string"))
    duplicate_keys = sort_array(
        collect_list(when(has_duplicate & ~duplicates_previous, key_text))
    )
    meter_stats = readings.groupBy(*meter_key).agg(
        *[F.sum(name).alias(name) for name in ("row_count", *ROW_CHECKS)],
        *alias_columns(
            duplicate_keys=F.sum(
                when(has_duplicate | duplicates_previous, col("row_count"))
            ),
            repeated_days=F.slice(duplicate_keys, 1, MAX_EXAMPLES),
            flatline=(F.max("run") >= settings.flatline_run).cast("long"),
            **coverage_aggregates(),
        ),
    )
    return meter_stats.withColumns(
        {
            code: condition.cast("long")
            for code, condition in history_issue_conditions(settings).items()
        }
    )


def _aggregate_totals(meter_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    count_columns = ("row_count", *ROW_CHECKS, "duplicate_keys", *METER_CHECKS)
    return meter_stats.groupBy(*by).agg(
        *[F.sum(name).alias(name) for name in count_columns],
        *alias_columns(
            meter_count=count("*"),
            date_min=F.min("first_date"),
            date_max=F.max("last_date"),
        ),
    )


def format_example(text: Column, position: Column | int = 0) -> Column:
    """Build the struct for an issue example in a report. Examples sort by position, then text."""
    return struct(*alias_columns(position=lit(position).cast("long"), text=text))


def _collect_examples(
    parsed_rows: DataFrame, meter_stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return one row per dataset, with a map from each failed check to its first few examples."""
    # Rescan the parsed rows only if the per-meter counts show row-level errors.
    all_rows_valid = meter_stats.filter(greatest(*ROW_CHECKS) > 0).isEmpty()
    error_conditions = _row_error_conditions(parsed_rows)
    invalid_rows = parsed_rows.filter(
        lit(False) if all_rows_valid else reduce(or_, error_conditions.values())
    )
    row_examples = invalid_rows.select(
        *by, explode(true_condition_names(error_conditions)).alias("code"), "example"
    )

    failed_checks = true_condition_names({code: col(code) > 0 for code in METER_CHECKS})
    meter_examples = meter_stats.select(
        *by, explode(failed_checks), format_example(col("meter_id"))
    )

    duplicate_keys = meter_stats.select(*by, explode("repeated_days").alias("day"))
    duplicate_examples = duplicate_keys.select(
        *by, lit("duplicate_keys"), format_example(col("day"))
    )

    all_examples = row_examples.union(meter_examples).union(duplicate_examples)
    first_examples = smallest_values(
        all_examples, [*by, "code"], "example", MAX_EXAMPLES, "first"
    )
    entries = collect_list(struct("code", col("first.text")))
    return first_examples.groupBy(*by).agg(map_from_entries(entries).alias("examples"))


def _with_verdict(dataset_stats: DataFrame) -> DataFrame:
    dataset_stats = dataset_stats.filter(col("column_names").isNotNull()).withColumns(
        {
            "missing_required_columns": size(missing_columns()),
            "extra_columns": size(extra_columns()),
        }
    )
    failed_levels = [
        when(col(check.code) > 0, check.after_levels) for check in BLOCKING_CHECKS
    ]
    dataset_stats = dataset_stats.withColumn(
        "levels_passed", coalesce(*failed_levels, lit(len(REJECT_REASONS)))
    )
    reason = get(lit(list(REJECT_REASONS)), col("levels_passed"))
    return dataset_stats.withColumns(
        {"dataset_valid": reason.isNull(), "reason": reason}
    )


def verdicts(
    headers: DataFrame, meter_stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add only ``dataset_valid`` and ``reason`` to ``headers``, which needs ``column_names``."""
    dataset_stats = merge_by_key([headers, _aggregate_totals(meter_stats, by)], by)
    return _with_verdict(dataset_stats).select(
        *headers.columns, "dataset_valid", "reason"
    )


def build_reports(
    headers: DataFrame,
    parsed_rows: DataFrame,
    meter_stats: DataFrame,
    scale_quantiles: DataFrame,
    by: Sequence[str],
    settings: ValidationSettings,
) -> DataFrame:
    """Build one report per row of ``headers``: verdict, blocking issues, warnings and summary.

    ``meter_stats`` is the materialized result of ``validate_meters``, and ``scale_quantiles`` has
    the ``SCALE_QUANTILES`` columns.
    """
    frames = [
        headers,
        _aggregate_totals(meter_stats, by),
        _collect_examples(parsed_rows, meter_stats, by),
        scale_quantiles,
    ]
    dataset_stats = _with_verdict(merge_by_key(frames, by)).withColumns(
        {
            "high_scale": (col("p99_kwh") > settings.max_p99_kwh).cast("int"),
            "low_scale": (col("p50_kwh") < settings.min_p50_kwh).cast("int"),
        }
    )
    levels_passed = col("levels_passed")
    header_examples = {
        "missing_required_columns": missing_columns(),
        "extra_columns": extra_columns(),
    }

    def build_issue(check):
        examples = header_examples.get(check.code, col("examples")[check.code])
        fields = alias_columns(
            code=lit(check.code),
            message=lit(check.message.format(**asdict(settings))),
            count=col(check.code).cast("long"),
            examples=coalesce(F.slice(examples, 1, MAX_EXAMPLES), array()),
        )
        return when(
            (levels_passed >= check.after_levels) & (col(check.code) > 0),
            struct(*fields),
        )

    include_summary = levels_passed >= SUMMARY_AFTER_LEVELS
    summary = alias_columns(
        row_count=when(include_summary, coalesce("row_count", lit(0))),
        meter_count=when(include_summary, coalesce("meter_count", lit(0))),
        date_min=when(include_summary, col("date_min")),
        date_max=when(include_summary, col("date_max")),
        **{name: when(col("dataset_valid"), col(name)) for name in SCALE_QUANTILES},
        unit_hint=lit(settings.unit_hint),
    )
    return dataset_stats.select(
        *by,
        "dataset_valid",
        "reason",
        *alias_columns(
            blocking_issues=array_compact(array(*map(build_issue, BLOCKING_CHECKS))),
            warnings=array_compact(array(*map(build_issue, WARNING_CHECKS))),
            summary=struct(*summary),
        ),
    )


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten the result of ``build_reports``, reducing warnings to their codes."""
    with_warning_codes = reports.drop("blocking_issues").withColumn(
        "warnings", col("warnings.code")
    )
    return with_warning_codes.select("*", "summary.*").drop("summary", "unit_hint")


@dataclass(frozen=True)
class ValidationReport:
    """Validation results for one dataset. Each issue has a code, message, count and examples."""

    dataset_valid: bool
    reason: str | None
    blocking_issues: list[dict]
    warnings: list[dict]
    summary: dict

    @classmethod
    def from_frame(cls, report: DataFrame) -> ValidationReport:
        """Collect the single row returned by ``build_dataset_report``."""
        report_json = to_json(struct("*"), {"ignoreNullFields": "false"})
        return cls(**json.loads(report.select(report_json).first()[0]))

    def require_valid(self) -> None:
        """Raise ``DatasetRejectedError`` with the full report text if validation failed."""
        if not self.dataset_valid:
            raise DatasetRejectedError(str(self))

    def __str__(self) -> str:
        lines = [
            (
                "Dataset accepted"
                if self.dataset_valid
                else f"Dataset blocked: {self.reason}"
            )
        ]
        for severity, issues in (
            ("blocking", self.blocking_issues),
            ("warning", self.warnings),
        ):
            for issue in issues:
                examples = (
                    f", such as {'; '.join(issue['examples'])}"
                    if issue["examples"]
                    else ""
                )
                lines.append(
                    f"  {severity}: {issue['message']} ({issue['count']}){examples}"
                )
        lines += [
            f"  {name}: {value}"
            for name, value in self.summary.items()
            if value is not None
        ]
        return "\n".join(lines)


def _select_raw_cells(raw: DataFrame, date_format: str | None) -> DataFrame:
    typed = typed_columns(raw, date_format)
    raw_values = [
        coalesce(col(name).cast("string"), lit("")) for name in REQUIRED_COLUMNS
    ]
    corrupt_record = (
        col(CORRUPT_RECORD_COLUMN)
        if CORRUPT_RECORD_COLUMN in raw.columns
        else lit(None).cast("string")
    )
    columns = alias_columns(
        meter_id=typed["meter_id"],
        reading_date=typed["reading_date"],
        consumption_kwh=typed["consumption_kwh"],
        has_bad_date=col("date").isNotNull() & typed["reading_date"].isNull(),
        is_malformed=corrupt_record.isNotNull(),
        example=format_example(coalesce(corrupt_record, concat_ws(",", *raw_values))),
    )
    return raw.select(columns)


def build_dataset_report(
    raw: DataFrame,
    settings: ValidationSettings = ValidationSettings(),
    date_format: str | None = None,
) -> DataFrame:
    """Build the single-row validation report for a file read by ``read_raw_readings``."""
    spark = raw.sparkSession
    headers = single_row_frame(
        spark,
        column_names=lit(raw.drop(CORRUPT_RECORD_COLUMN).columns).cast("array<string>"),
    )
    if not set(REQUIRED_COLUMNS) <= set(raw.columns):
        # The header check already rejects the dataset, so skip reading the rows.
        raw = single_row_frame(spark, **dict.fromkeys(REQUIRED_COLUMNS, lit(""))).limit(
            0
        )
    parsed_rows = _select_raw_cells(raw, date_format)
    meter_stats, quantiles = run_concurrently(
        spark,
        lambda: materialize(validate_meters(parsed_rows, [], settings)),
        lambda: exact_quantiles(
            parsed_rows, "consumption_kwh", list(SCALE_QUANTILES.values())
        ),
    )
    quantile_columns = {
        name: lit(value).cast("double")
        for name, value in zip(SCALE_QUANTILES, quantiles)
    }
    return build_reports(
        headers,
        parsed_rows,
        meter_stats,
        single_row_frame(spark, **quantile_columns),
        [],
        settings,
    )


def validate_dataset(
    raw: DataFrame,
    settings: ValidationSettings = ValidationSettings(),
    date_format: str | None = None,
) -> ValidationReport:
    """Validate a file read by ``read_raw_readings``."""
    return ValidationReport.from_frame(build_dataset_report(raw, settings, date_format))
