"""The command line of the text models: fit one on a trusted corpus, then score others with it."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wattsieve.errors import UnsafeOutputError, WattsieveError
from wattsieve.llm.language_id import (
    LanguageIdentifier,
    fit_language_identifier,
    identify_languages,
)
from wattsieve.llm.model_store import load_model, save_model
from wattsieve.llm.perplexity import score_perplexity
from wattsieve.llm.pitman_yor import PitmanYorModel, fit_pitman_yor
from wattsieve.llm.quality_classifier import (
    QualityClassifier,
    fit_quality_classifier,
    score_quality,
)
from wattsieve.session import build_session
from wattsieve.sources import files

SCORERS = {
    LanguageIdentifier: identify_languages,
    QualityClassifier: score_quality,
    PitmanYorModel: score_perplexity,
}


def _fit(spark: SparkSession, options: argparse.Namespace) -> None:
    docs_df = spark.read.parquet(options.documents)
    if options.kind == "quality":
        model = fit_quality_classifier(docs_df, spark.read.parquet(options.labels))
    elif options.kind == "language":
        model = fit_language_identifier(docs_df)
    else:
        model = fit_pitman_yor(docs_df)
    save_model(spark, model, options.output)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    model = load_model(spark, options.model)
    scored_df = SCORERS[type(model)](spark.read.parquet(options.documents), model)
    scored_df.write.parquet(options.output)


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="python -m wattsieve.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    fit_parser = subparsers.add_parser("fit", help="learn a model and store it")
    fit_parser.add_argument("kind", choices=("language", "quality", "perplexity"))
    fit_parser.add_argument(
        "documents", help="Parquet with doc_id and text, and lang for languages"
    )
    fit_parser.add_argument("output", help="a new folder for the model")
    fit_parser.add_argument(
        "--labels", help="for quality: Parquet with doc_id and quality, 0 or 1"
    )
    fit_parser.set_defaults(run=_fit)

    score_parser = subparsers.add_parser(
        "score", help="score every document with a stored model"
    )
    score_parser.add_argument("model", help="the folder that fit made")
    score_parser.add_argument("documents", help="Parquet with doc_id and text")
    score_parser.add_argument("output", help="a new folder for the scores")
    score_parser.set_defaults(run=_score)

    options = parser.parse_args(argv)
    if options.command == "fit" and (options.kind == "quality") != bool(options.labels):
        fit_parser.error("a quality model needs --labels, and no other takes them")
    return options


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code. Fail fast if the output path already exists."""
    options = _parse_args(argv)
    spark = spark or build_session()
    try:
        if files.exists(spark, options.output):
            raise UnsafeOutputError(f"{options.output} exists; name a new folder")
        options.run(spark, options)
    except WattsieveError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
