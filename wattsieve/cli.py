"""The command line: validate a file, rank its meters, redo one stage, or run any job by name."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wattsieve.catalog import JOBS, JOBS_BY_TOPIC
from wattsieve.errors import WattsieveError
from wattsieve.operators.validation import validate_dataset
from wattsieve.plans import assessment, full_run, reranking, stages
from wattsieve.session import build_session
from wattsieve.settings import RunSettings, StlSettings
from wattsieve.sources import files
from wattsieve.sources.readings import (
    read_raw_for_reuse,
    read_external_table,
    cast_readings,
)
from wattsieve.sources.stages import StageStore
from wattsieve.streaming import drop_folder

DETECTORS = {"rolling": stages.run_rolling, "stl": stages.run_stl}
DOWNSTREAM_STAGES = {
    "hybrid": stages.run_hybrid,
    "incidents": stages.run_incidents,
    "meter_risk": stages.run_meter_risk,
    "ranking": lambda store, _settings: stages.run_ranking(store),
}
IMPORTABLE_STAGES = ("rolling", "stl", "hybrid", "incidents", "meter_risk")
STL_PRESETS = {"standard": StlSettings, "steady": StlSettings.steady}
PREVIEW_ORDER = ("ml_rank", "inspection_rank", "meter_id", "reading_date", "start_date")


def _apply_overrides(settings, options: argparse.Namespace):
    """Return a copy of ``settings`` with the command-line overrides applied."""
    overrides = {name: getattr(options, name, None) for name in vars(settings)}
    return replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_settings(
    options: argparse.Namespace, defaults: RunSettings = RunSettings()
) -> RunSettings:
    stl = defaults.stl
    if options.stl_fit or options.period:
        preset = options.stl_fit or (
            "steady" if stl == StlSettings.steady() else "standard"
        )
        stl = STL_PRESETS[preset](options.period or stl.period)
    sections = {"gate": defaults.gate, "rolling": defaults.rolling, "stl": stl}
    sections = {
        name: _apply_overrides(section, options) for name, section in sections.items()
    }
    return replace(_apply_overrides(defaults, options), **sections)


def _preview(df: DataFrame, num_rows: int) -> None:
    sort_columns = [name for name in PREVIEW_ORDER if name in df.columns]
    (df.orderBy(*sort_columns) if sort_columns else df).show(num_rows, truncate=40)


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = _build_settings(options)
    raw_df = read_raw_for_reuse(spark, options.input, multi_line=settings.multi_line)
    report = validate_dataset(raw_df, settings.gate, settings.date_format)
    if options.report:
        files.require_disjoint_paths(spark, options.input, options.report)
        files.write_text(spark, options.report, json.dumps(asdict(report), indent=2))
    report.require_valid()
    print(report)


def _rank(spark: SparkSession, options: argparse.Namespace) -> None:
    result = full_run.rank_meters(
        spark,
        options.input,
        options.output,
        _build_settings(options),
        resume=options.resume,
    )
    result.report.require_valid()
    print(result.report)
    if result.unfitted_meters:
        print(
            f"  warning: meters without an STL fit; see --stl-fit ({result.unfitted_meters})"
        )
    _preview(result.ranking, options.rows)


def _detect(spark: SparkSession, options: argparse.Namespace) -> None:
    store = StageStore(spark, options.output)
    settings = _build_settings(options)
    files.require_disjoint_paths(spark, options.input, store.path(options.name))
    raw_df = read_raw_for_reuse(spark, options.input, multi_line=settings.multi_line)
    validate_dataset(raw_df, settings.gate, settings.date_format).require_valid()
    scored_df = DETECTORS[options.name](
        store, cast_readings(raw_df, settings.date_format), settings
    )
    if options.name == "stl":
        stages.warn_of_unfitted_meters(store, settings)
    _preview(scored_df, options.rows)


def _stage(spark: SparkSession, options: argparse.Namespace) -> None:
    store = StageStore(spark, options.output)
    _preview(
        DOWNSTREAM_STAGES[options.name](store, _build_settings(options)), options.rows
    )


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> None:
    assessment.evaluate_stored_detectors(StageStore(spark, options.output)).show()


def _rerank(spark: SparkSession, options: argparse.Namespace) -> None:
    store = StageStore(spark, options.output)
    if options.model is None:
        stages.run_labels(store, stages.load_stored_ground_truth(store))
        reranking.run_ranker_comparison(store, reranking.run_rerank(store)).show()
    model_path = options.model or reranking.train_and_save(store)
    _preview(reranking.run_priority_list(store, model_path), options.rows)


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    _preview(StageStore(spark, options.output).read(options.table), options.rows)


def _load_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    _preview(
        drop_folder.load_drop_folder(spark, options.folder, options.output),
        options.rows,
    )


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    store = StageStore(spark, options.output)
    files.require_disjoint_paths(spark, options.file, store.path(options.name))
    _preview(
        store.write(options.name, read_external_table(spark, options.file)),
        options.rows,
    )


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    store = StageStore(spark, options.output)
    parameters = inspect.signature(job).parameters
    defaults = (
        parameters["settings"].default if "settings" in parameters else RunSettings()
    )
    settings = _build_settings(options, defaults)
    common_kwargs = {
        "output_dir": options.output,
        "settings": settings,
        "strict": options.strict,
    }
    job_kwargs = {
        name: common_kwargs[name] for name in parameters if name in common_kwargs
    }
    for name, _, value in (assignment.partition("=") for assignment in options.set):
        if name not in parameters or type(parameters[name].default) not in (int, float):
            raise WattsieveError(f"{options.name} has no number called {name}")
        job_kwargs[name] = type(parameters[name].default)(value)
    if "settings" not in job_kwargs and settings != RunSettings():
        raise WattsieveError(f"{options.name} takes no tuning options")
    result_df = job(spark, options.data_dir, **job_kwargs)
    _preview(store.write(f"results/{options.name}", result_df), options.rows)


def _describe_jobs(name: str | None) -> None:
    if name:
        print(inspect.getdoc(JOBS[name]))
        return
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__}: {inspect.getdoc(job).splitlines()[0]}")


def _build_tuning_parser() -> argparse.ArgumentParser:
    """Build the parent parser for the tuning options.

    Omitted options fall back to the defaults in ``wattsieve.settings``, or to the job's own.
    """
    parser = argparse.ArgumentParser(add_help=False)
    for flag, arg_type, help_text in (
        ("--date-format", str, "Spark pattern of the dates, if not yyyy-MM-dd"),
        ("--min-days", int, "dates that every meter must have"),
        ("--max-missing-ratio", float, "missing days that draw a warning"),
        ("--flatline-run", int, "equal readings that draw a warning"),
        ("--window", int, "readings in the rolling window"),
        ("--threshold", float, "rolling z-score above which a day is flagged"),
        ("--period", int, "readings in one seasonal cycle"),
        ("--seasonal-degree", int, "0 if the season can't grow or shrink"),
        ("--reweightings", int, "robustness passes of the decomposition"),
        ("--meter-quantile", float, "a meter's own STL flag quantile"),
        ("--hybrid-quantile", float, "STL quantile over all meters"),
        ("--gap-days", int, "largest gap within an incident"),
    ):
        parser.add_argument(flag, type=arg_type, help=help_text)
    add = parser.add_argument
    add(
        "--stl-fit",
        choices=list(STL_PRESETS),
        help="steady suits histories of under four cycles",
    )
    add(
        "--min-stl-readings",
        type=int,
        dest="min_readings",
        help="readings needed for STL",
    )
    add(
        "--multi-line",
        action="store_const",
        const=True,
        help="CSV fields may hold line breaks",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattsieve", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    tuning = _build_tuning_parser()
    positional_help = {
        "input": "CSV or Parquet readings, a file or a folder",
        "output": "folder of the stage tables and reports",
        "table": "name of a stage table",
        "file": "Parquet table written by another tool",
        "folder": "folder in which CSV files land",
        "data_dir": "folder of the input tables",
    }

    def add_command(
        name, handler, help_text, *positionals, choices=None, tunable=False
    ):
        subparser = commands.add_parser(
            name, help=help_text, parents=[tuning] if tunable else []
        )
        if choices:
            subparser.add_argument(
                "name", choices=list(choices), metavar="NAME", help="%(choices)s"
            )
        for positional in positionals:
            subparser.add_argument(positional, help=positional_help[positional])
        subparser.add_argument(
            "--rows", type=int, default=20, help="result rows to print"
        )
        subparser.set_defaults(run=handler)
        return subparser

    validate = add_command(
        "validate", _validate, "put a file through the gate", "input", tunable=True
    )
    validate.add_argument("--report", help="where to save the report as JSON")
    rank = add_command(
        "rank", _rank, "run every stage", "input", "output", tunable=True
    )
    rank.add_argument(
        "--resume", action="store_true", help="reuse finished, unchanged stages"
    )
    add_command(
        "detect",
        _detect,
        "run one detector",
        "input",
        "output",
        choices=DETECTORS,
        tunable=True,
    )
    add_command(
        "stage",
        _stage,
        "redo one later stage",
        "output",
        choices=DOWNSTREAM_STAGES,
        tunable=True,
    )
    add_command(
        "evaluate",
        _evaluate,
        "measure a run's detectors against its truth labels",
        "output",
    )
    rerank = add_command(
        "rerank", _rerank, "re-rank a run's meters with a random forest", "output"
    )
    rerank.add_argument("--model", help="use this stored model instead of training one")
    add_command(
        "show", _show, "print the first rows of a stage table", "output", "table"
    )
    add_command(
        "load-folder", _load_folder, "load newly landed CSV files", "folder", "output"
    )
    add_command(
        "adopt",
        _adopt,
        "take over a stage table",
        "file",
        "output",
        choices=IMPORTABLE_STAGES,
    )
    job = add_command(
        "job",
        _job,
        "run a job by name",
        "data_dir",
        "output",
        choices=JOBS,
        tunable=True,
    )
    job.add_argument(
        "--strict", action="store_true", help="exit with 1 if a checking job objects"
    )
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=N",
        help="such as crew_capacity=8",
    )
    jobs = commands.add_parser("jobs", help="list the jobs, or explain one")
    jobs.add_argument("name", nargs="?", choices=list(JOBS), metavar="NAME")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        _describe_jobs(options.name)
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wattsieve").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except WattsieveError as error:
        print(error, file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        print(
            f"no such file or folder: {error.getMessageParameters()['path']}",
            file=sys.stderr,
        )
        return 1
    return 0
