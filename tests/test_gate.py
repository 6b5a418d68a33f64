"""Tests for single-file validation and the reports, warnings and errors from upload checks."""

import json

import pandas as pd
import pytest

from tests.support import (
    simulate_large_cluster,
    connect_duckdb,
    day,
    make_df,
    make_series,
)
from wattsieve.errors import DatasetRejectedError, SchemaViolationError
from wattsieve.operators.strict_schema import schema_violations
from wattsieve.operators.validation import validate_dataset
from wattsieve.plans import health, intake
from wattsieve.settings import ValidationSettings
from wattsieve.sources.readings import read_raw_readings

RAW_SCHEMA = "meter_id string, date string, consumption_kwh string"


def make_raw_rows(meter_id, values=range(1, 31), days=None):
    return [
        (meter, str(date), str(kwh))
        for meter, date, kwh in make_series(meter_id, values, days)
    ]


def run_validation(spark, rows, schema=RAW_SCHEMA, **settings):
    return validate_dataset(
        make_df(spark, rows, schema), ValidationSettings(**settings)
    )


def summarise_issues(issues):
    return [(issue["code"], issue["count"], issue["examples"]) for issue in issues]


def test_valid_dataset_passes_with_summary(spark):
    report = run_validation(spark, [*make_raw_rows("A"), ("A", None, "31")])
    report.require_valid()
    assert (report.reason, report.blocking_issues, report.warnings) == (None, [], [])
    assert report.summary == {
        "row_count": 31,
        "meter_count": 1,
        "date_min": "2024-01-01",
        "date_max": "2024-01-30",
        "p50_kwh": 16.0,
        "p99_kwh": pytest.approx(30.7),
        "unit_hint": "kWh",
    }


def test_missing_columns_short_circuit_validation(spark):
    report = run_validation(spark, [(None, "never")], "meter_id string, DATE string")
    assert summarise_issues(report.blocking_issues) == [
        ("missing_required_columns", 2, ["date", "consumption_kwh"])
    ]
    assert report.warnings == []
    with pytest.raises(DatasetRejectedError, match="missing_required_columns"):
        report.require_valid()


def test_all_invalid_values_are_reported_together(spark):
    # These values are intentionally invalid.
    rows = [
        (None, "2024-01-01", "1"),
        ("A", "2023-02-30", "1d"),
        ("A", "2024-01-02", "-1"),
    ] * 2
    report = run_validation(spark, rows, f"{RAW_SCHEMA}, `a.b` string")
    assert report.reason == "blocking_type_or_parse_errors"
    assert summarise_issues(report.blocking_issues) == [
        ("null_meter_id", 2, [",2024-01-01,1"] * 2),
        ("bad_date", 2, ["A,2023-02-30,1d"] * 2),
        ("bad_consumption", 2, ["A,2023-02-30,1d"] * 2),
        ("negative_consumption", 2, ["A,2024-01-02,-1"] * 2),
    ]
    assert summarise_issues(report.warnings) == [("extra_columns", 1, ["a.b"])]
    assert report.summary["row_count"] is None


@pytest.mark.parametrize("max_group_rows", [5, 1000])
def test_counts_all_rows_with_duplicate_keys(spark, max_group_rows):
    rows = (
        make_raw_rows("A")
        + make_raw_rows("A", [9, 9, 9], [2, 5, 5])
        + [("A", None, "1")] * 2
    )
    with simulate_large_cluster(spark, max_group_rows):
        report = run_validation(spark, rows)
    assert summarise_issues(report.blocking_issues) == [
        ("duplicate_keys", 7, ["A", "A 2024-01-02", "A 2024-01-05"])
    ]


def test_rejects_short_histories_and_still_warns_on_sparse_meters(spark):
    rows = [row for n in range(7) for row in make_raw_rows(f"short{n}", [1] * 29)]
    rows += make_raw_rows("sparse", range(49), [*range(1, 49), 100])
    rows += make_raw_rows("half", range(50), [*range(1, 50), 100])
    report = run_validation(spark, rows)
    examples = [f"short{n}" for n in range(5)]
    assert summarise_issues(report.blocking_issues) == [
        ("insufficient_history", 7, examples)
    ]
    assert summarise_issues(report.warnings) == [("sparse_meters", 1, ["sparse"])]
    assert (report.summary["meter_count"], report.summary["p50_kwh"]) == (9, None)
    assert run_validation(spark, rows, min_days=29).dataset_valid


@pytest.mark.parametrize(
    ("values", "codes"),
    [
        ([*range(17), *[50] * 13], []),
        ([*range(16), *[50] * 14], ["flatline"]),
        (range(200_000, 200_030), ["high_scale"]),
        ([n / 10_000 for n in range(30)], ["low_scale"]),
    ],
)
def test_warnings_do_not_fail_validation(spark, values, codes):
    report = run_validation(spark, make_raw_rows("A", values))
    assert (
        report.dataset_valid
        and [warning["code"] for warning in report.warnings] == codes
    )


def test_pandas_parquet_accepts_numeric_ids_and_rejects_nan(spark, tmp_path):
    keys_pdf = pd.DataFrame(
        {"meter_id": 7, "date": pd.date_range("2024-01-01", periods=30)}
    )
    keys_pdf.assign(consumption_kwh=range(30)).to_parquet(tmp_path / "good.parquet")
    keys_pdf.assign(consumption_kwh=float("nan")).to_parquet(tmp_path / "bad.parquet")
    valid_report, invalid_report = (
        validate_dataset(read_raw_readings(spark, tmp_path / f"{name}.parquet"))
        for name in ("good", "bad")
    )
    assert (
        valid_report.dataset_valid and valid_report.summary["date_max"] == "2024-01-30"
    )
    assert [
        issue[:2] for issue in summarise_issues(invalid_report.blocking_issues)
    ] == [("bad_consumption", 30)]


def test_csv_line_with_decimal_comma_is_not_silently_truncated(spark, tmp_path):
    # The last line is intentionally malformed.
    lines = [
        "meter_id,date,consumption_kwh",
        *map(",".join, make_raw_rows("A")),
        "A,2024-02-01,12,5",
    ]
    (tmp_path / "readings.csv").write_text("\n".join(lines))
    report = validate_dataset(read_raw_readings(spark, tmp_path / "readings.csv"))
    assert summarise_issues(report.blocking_issues) == [
        ("malformed_line", 1, ["A,2024-02-01,12,5"])
    ]


def test_supports_custom_date_format(spark):
    raw_df = make_df(
        spark, [("A", f"{day(n):%d/%m/%Y}", str(n)) for n in range(1, 31)], RAW_SCHEMA
    )
    assert not validate_dataset(raw_df).dataset_valid
    assert (
        validate_dataset(raw_df, date_format="dd/MM/yyyy").summary["date_min"]
        == "2024-01-01"
    )


def test_stored_readings_are_validated_as_one_dataset(spark, sample, awkward):
    aggregates = (
        "count(*), count(DISTINCT meter_id), quantile_cont(consumption_kwh, 0.99)"
    )
    (expected,) = (
        connect_duckdb(sample)
        .sql(f"SELECT {aggregates} FROM consumption_daily")
        .fetchall()
    )
    result = health.validate_stored_readings(spark, sample).first()
    assert (result.row_count, result.meter_count, result.p99_kwh) == pytest.approx(
        expected
    )
    result = health.validate_stored_readings(spark, awkward).first()
    assert (result.reason, result.warnings) == (
        "insufficient_history",
        ["sparse_meters"],
    )


def test_upload_reports_are_saved_before_rejection_is_raised(spark, awkward, tmp_path):
    with pytest.raises(DatasetRejectedError):
        intake.validate_uploads(spark, awkward, tmp_path, strict=True)
    report_files = (tmp_path / "upload_reports").glob("*.json")
    records = [
        json.loads(line)
        for file in report_files
        for line in file.read_text().splitlines()
    ]
    reports = {report["upload_id"]: report for report in records}
    assert sorted(reports) == list(range(18))
    assert summarise_issues(reports[11]["blocking_issues"]) == [
        ("bad_consumption", 12, [f"row {n}" for n in range(1, 6)]),
        ("negative_consumption", 2, ["row 13", "row 16"]),
    ]
    assert summarise_issues(reports[4]["warnings"]) == [
        ("extra_columns", 2, ["note", "note"]),
        ("sparse_meters", 1, ["D"]),
        ("flatline", 1, ["C"]),
    ]


def test_schema_violations_are_logged_and_raise_in_strict_mode(spark, awkward, caplog):
    intake.strict_schema_check(spark, awkward)
    assert "17 uploads break the strict schema" in caplog.text
    with pytest.raises(SchemaViolationError):
        intake.strict_schema_check(spark, awkward, strict=True)


def test_validates_typed_readings_against_strict_schema(spark):
    schema = """
        meter_id string, reading_date date, consumption_kwh double, customer_type string,
        region_id string, data_source string"""
    valid_row = ("A", day(1), 0.0, "agri", "R", "synthetic")
    invalid_row = ("", day(1), -1.0, "farm", "R", None)
    assert schema_violations(make_df(spark, [valid_row], schema)) == {}
    assert schema_violations(
        make_df(spark, [valid_row, invalid_row], schema)
    ) == dict.fromkeys(
        ["bad_meter_id", "bad_consumption", "bad_customer_type", "bad_data_source"], 1
    )
    renamed_df = make_df(spark, [valid_row], schema).withColumnRenamed(
        "region_id", "zone"
    )
    assert schema_violations(renamed_df) == {
        "missing_columns": ["region_id"],
        "unknown_columns": ["zone"],
    }
