"""Tests for the entry point and CLI: stage tables, validation, resume and overwrite protection."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests import plain_run
from tests.support import (
    assert_same_rows,
    day,
    saved_report,
    collect_sorted,
    write_tables,
)
from wattsieve.catalog import JOBS
from wattsieve.cli import main
from wattsieve.errors import MissingColumnsError, MissingStageError, UnsafeOutputError
from wattsieve.operators import hybrid
from wattsieve.plans import assessment, full_run, reranking, stages
from wattsieve.plans.full_run import rank_meters
from wattsieve.settings import RollingSettings, RunSettings, StlSettings
from wattsieve.sources.stages import StageStore

WEEKLY_SETTINGS = RunSettings(stl=StlSettings(period=7))
STAGES = {"rolling", "stl", "hybrid", "incidents", "meter_risk", "ranking"}


def make_synthetic_readings(seed=0, meters=12, days=90):
    rng = np.random.default_rng(seed)
    keys = [(f"{meter:03}", day(n)) for meter in range(meters) for n in range(days)]
    readings = pd.DataFrame(keys, columns=["meter_id", "date"])
    is_spike = rng.random(len(readings)) < np.linspace(0.01, 0.06, len(readings))
    kwh = rng.normal(10, 1, len(readings)).round(3) * np.where(is_spike, 3, 1)
    return readings.assign(consumption_kwh=kwh, generated_anomaly=is_spike).sample(
        frac=1, random_state=1
    )


@pytest.fixture
def csv_file(tmp_path):
    make_synthetic_readings().to_csv(tmp_path / "readings.txt", index=False)
    return str(tmp_path / "readings.txt")


def assert_ranking_matches_reference(ranking, readings):
    scored = plain_run.scored_days(
        readings.rename(columns={"date": "reading_date"}), 7, (7, 15, 9), 30
    )
    expected = plain_run.ranking(plain_run.incidents(plain_run.hybrid_days(scored)))
    assert (
        assert_same_rows(
            ranking, plain_run.to_arrow_table(expected, ranking.columns), 1e-6
        )
        > 0
    )


def test_rejected_dataset_writes_only_validation_report(spark, tmp_path):
    make_synthetic_readings(days=29).to_parquet(tmp_path / "short.Parquet")
    result = rank_meters(spark, tmp_path / "short.Parquet", tmp_path / "out")
    assert (
        result.ranking.count() == 0 and result.ranking.columns[-1] == "inspection_rank"
    )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["reports"]
    assert (
        saved_report(tmp_path / "out", "validation")["reason"] == "insufficient_history"
    )


def test_resume_reuses_completed_stages_and_overwrites_partial_output(
    spark, csv_file, tmp_path
):
    out_dir = tmp_path / "out"

    def fail_after_partial_write(store, *_args):
        spark.range(10).write.parquet(store.path("hybrid"))
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "run_hybrid", fail_after_partial_write)
        rank_meters(spark, csv_file, out_dir, WEEKLY_SETTINGS)
    original_mtimes = {
        file: file.stat().st_mtime_ns
        for name in ("rolling", "stl")
        for file in (out_dir / name).iterdir()
    }

    result = rank_meters(spark, csv_file, out_dir, WEEKLY_SETTINGS, resume=True)
    assert result.reused == {"rolling", "stl"}
    assert {
        file: file.stat().st_mtime_ns for file in original_mtimes
    } == original_mtimes
    assert StageStore(spark, out_dir).read("hybrid").count() == len(
        make_synthetic_readings()
    )
    assert_ranking_matches_reference(result.ranking, make_synthetic_readings())


def test_stage_is_reused_only_if_input_and_parameters_are_unchanged(
    spark, csv_file, tmp_path
):
    def resume_run(settings):
        return rank_meters(spark, csv_file, tmp_path / "out", settings, resume=True)

    assert resume_run(WEEKLY_SETTINGS).reused == set()
    assert resume_run(WEEKLY_SETTINGS).reused == STAGES
    assert resume_run(replace(WEEKLY_SETTINGS, gap_days=5)).reused == {
        "rolling",
        "stl",
        "hybrid",
    }
    assert resume_run(
        replace(WEEKLY_SETTINGS, rolling=RollingSettings(window=20))
    ).reused == {"stl"}
    rank_meters(
        spark,
        csv_file,
        tmp_path / "fresh",
        replace(WEEKLY_SETTINGS, rolling=RollingSettings(20)),
    )
    for name in STAGES:
        assert_same_rows(
            *(
                StageStore(spark, tmp_path / run_dir).read(name)
                for run_dir in ("out", "fresh")
            )
        )
    make_synthetic_readings(seed=9).to_csv(csv_file, index=False)
    result = resume_run(WEEKLY_SETTINGS)
    assert result.reused == set()
    assert_ranking_matches_reference(result.ranking, make_synthetic_readings(seed=9))


def test_run_refuses_to_overwrite_input(spark, tmp_path):
    (tmp_path / "rolling").mkdir()
    make_synthetic_readings().to_csv(tmp_path / "rolling" / "part-0.csv", index=False)
    with pytest.raises(UnsafeOutputError):
        rank_meters(spark, tmp_path / "rolling", tmp_path)
    assert (tmp_path / "rolling" / "part-0.csv").exists()


def test_cli_validate_exits_with_1_on_rejected_dataset(
    spark, csv_file, tmp_path, capsys
):
    report_path = tmp_path / "report.json"
    assert main(["validate", csv_file]) == 0
    assert "Dataset accepted" in capsys.readouterr().out
    assert (
        main(["validate", csv_file, "--min-days", "91", "--report", str(report_path)])
        == 1
    )
    assert "fewer than 91 dates (12), such as 000; 001" in capsys.readouterr().err
    assert json.loads(report_path.read_text())["reason"] == "insufficient_history"


def test_cli_reports_missing_input_without_stack_trace(spark, tmp_path, capsys):
    assert main(["rank", str(tmp_path / "absent.csv"), str(tmp_path / "out")]) == 1
    assert "no such file or folder" in capsys.readouterr().err


def test_cli_runs_individual_stages(spark, csv_file, tmp_path, capsys):
    out_dir = str(tmp_path / "out")
    assert main(["stage", "hybrid", out_dir]) == 1
    assert "no finished rolling table" in capsys.readouterr().err
    for name in ("rolling", "stl"):
        assert main(["detect", name, csv_file, out_dir, "--period", "7"]) == 0
    for name in ("hybrid", "incidents", "meter_risk", "ranking"):
        assert main(["stage", name, out_dir]) == 0
    assert_ranking_matches_reference(
        StageStore(spark, out_dir).read("ranking"), make_synthetic_readings()
    )


def test_cli_rank_evaluate_and_rerank(spark, csv_file, tmp_path, capsys):
    out_dir = str(tmp_path / "out")
    assert main(["rank", csv_file, out_dir, "--period", "7"]) == 0
    assert main(["evaluate", out_dir]) == 0
    assert main(["rerank", out_dir]) == 0
    assert main(["rerank", out_dir, "--model", f"{out_dir}/forest_model"]) == 0
    assert main(["show", out_dir, "incidents", "--rows", "3"]) == 0
    stdout = capsys.readouterr().out
    for column in (
        "inspection_rank",
        "recall_score",
        "roc_auc",
        "ml_rank",
        "dominant_signal",
    ):
        assert column in stdout


def test_cli_lists_and_runs_jobs_by_name(spark, sample, tmp_path, capsys):
    assert main(["jobs"]) == 0
    job_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith(" ")
    ]
    assert [line.split(":")[0].strip() for line in job_lines] == list(JOBS)
    assert main(["jobs", "stream_silent_meters"]) == 0
    assert "72 hours" in capsys.readouterr().out
    for name in ("meter_history_coverage", "chronic_meter_labels"):
        assert main(["job", name, sample, str(tmp_path)]) == 0
        assert StageStore(spark, tmp_path).read(f"results/{name}").count() > 0


def test_cli_forwards_tuning_options_and_rejects_unsupported_ones(spark, tmp_path):
    rows = (
        make_synthetic_readings()
        .rename(columns={"date": "reading_date"})
        .to_dict("records")
    )
    dirs = [
        write_tables(tmp_path / "data", consumption_daily=rows),
        str(tmp_path / "out"),
    ]
    assert main(["job", "meter_risk_stage", *dirs, "--period", "7"]) == 0
    risk = StageStore(spark, tmp_path / "out").read("meter_risk")
    assert_ranking_matches_reference(risk, make_synthetic_readings())
    assert main(["job", "upload_preview", *dirs, "--period", "7"]) == 1


def test_cli_strict_schema_check_exits_with_1_on_violations(
    spark, awkward, tmp_path, capsys
):
    assert main(["job", "strict_schema_check", awkward, str(tmp_path), "--strict"]) == 1
    assert "break the strict schema" in capsys.readouterr().err


def test_run_continues_from_table_written_by_pandas(spark, tmp_path):
    scores = {
        "anomaly_score": [3.2, np.nan, 0.1],
        "stl_anomaly_score": [np.nan, 9.0, 0.2],
    }
    days = pd.DataFrame(
        {"meter_id": 7, "date": pd.date_range(day(1), periods=3), **scores}
    )
    days.assign(hybrid_candidate=[True, True, False]).to_parquet(
        tmp_path / "days.parquet"
    )
    out_dir = str(tmp_path / "out")
    assert main(["adopt", "hybrid", str(tmp_path / "days.parquet"), out_dir]) == 0
    assert main(["stage", "incidents", out_dir]) == 0
    incidents = collect_sorted(StageStore(spark, out_dir).read("incidents"))
    assert incidents == [("7", day(1), day(2), 2, 3.2, 9.0, "drift")]


def test_rerank_runs_from_adopted_hybrid_table(spark, csv_file, tmp_path):
    rank_meters(spark, csv_file, tmp_path / "first", WEEKLY_SETTINGS)
    store = StageStore(spark, tmp_path / "second")
    with pytest.raises(MissingStageError):
        reranking.run_from_hybrid(store)
    assert (
        main(["adopt", "hybrid", str(tmp_path / "first" / "hybrid"), store.folder]) == 0
    )
    for command in (["stage", "incidents"], ["stage", "meter_risk"], ["rerank"]):
        assert main([*command, store.folder]) == 0
    assert store.read("priority_list").count() == store.read("meter_risk").count() > 0

    store.write(
        "hybrid",
        StageStore(spark, tmp_path / "first").read("hybrid").drop("generated_anomaly"),
    )
    with pytest.raises(MissingColumnsError, match="generated_anomaly"):
        reranking.run_from_hybrid(store)


def test_jobs_reuse_stl_stage_unless_stale(spark, tmp_path, monkeypatch):
    rows = (
        make_synthetic_readings()
        .rename(columns={"date": "reading_date"})
        .to_dict("records")
    )
    data_dir = write_tables(tmp_path / "data", consumption_daily=rows)
    out_dir = tmp_path / "out"
    jobs = (reranking.forest_rerank_meters, assessment.detector_comparison)
    expected = [
        job(spark, data_dir, settings=WEEKLY_SETTINGS).toArrow() for job in jobs
    ]
    full_run.rank_meters_end_to_end(spark, data_dir, out_dir, settings=WEEKLY_SETTINGS)

    def fail_if_called(*_args):
        raise InterruptedError

    monkeypatch.setattr(hybrid, "stl_residual_detector", fail_if_called)
    for job, rows in zip(jobs, expected):
        assert (
            assert_same_rows(
                job(spark, data_dir, out_dir, settings=WEEKLY_SETTINGS), rows
            )
            > 0
        )
    jobs[0](
        spark,
        data_dir,
        out_dir,
        settings=replace(WEEKLY_SETTINGS, rolling=RollingSettings(20)),
    )
    with pytest.raises(InterruptedError):
        jobs[0](
            spark, data_dir, out_dir, settings=RunSettings(stl=StlSettings(period=14))
        )


def test_multi_line_option_parses_quoted_line_breaks(spark, tmp_path, capsys):
    readings = make_synthetic_readings()
    path = str(tmp_path / "noted.csv")
    out_dir = str(tmp_path / "out")
    notes = ['seal broken,\nsays "tenant"'] + [None] * (len(readings) - 1)
    readings.assign(note=notes).to_csv(path, index=False)
    assert main(["validate", path]) == 1
    assert "quoted line breaks need multi_line" in capsys.readouterr().err
    for command in (
        ["validate", path],
        ["detect", "rolling", path, out_dir],
        ["rank", path, out_dir],
    ):
        assert main([*command, "--multi-line", "--period", "7"]) == 0
    assert_ranking_matches_reference(
        StageStore(spark, out_dir).read("ranking"), readings
    )
    assert main(["rank", path, out_dir, "--resume", "--period", "7"]) == 1
