"""Test that saved models reproduce their original scores through the Python API and the CLI."""

import json

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import documents, generate_text, write_corpus
from tests.support import collect_sorted
from wattsieve.errors import MissingStageError
from wattsieve.llm import cli
from wattsieve.llm.language_id import fit_language_identifier
from wattsieve.llm.model_store import METADATA_FILE, load_model, save_model
from wattsieve.llm.pitman_yor import PitmanYorSettings, fit_pitman_yor
from wattsieve.llm.quality_classifier import fit_quality_classifier
from wattsieve.llm.tables import load_text_table
from wattsieve.sources.scratch import temporary_tables

SHORT_CHAIN = PitmanYorSettings(discount=0.7, burn_in=0, samples=2)
MODEL_FITTERS = {
    "language": lambda docs, labels: fit_language_identifier(docs),
    "quality": fit_quality_classifier,
    "perplexity": lambda docs, labels: fit_pitman_yor(docs, SHORT_CHAIN),
}


def write_labelled_corpus(folder, n_docs):
    languages = [("aa", "bb")[n % 2] for n in range(n_docs)]
    rows = [
        (n, generate_text(n, 60, language), language)
        for n, language in enumerate(languages)
    ]
    return write_corpus(
        folder, documents=rows, labels=[(n, n % 2) for n in range(n_docs)]
    )


@pytest.mark.parametrize("size", [40, 0])
@pytest.mark.parametrize("kind", MODEL_FITTERS)
def test_saved_model_reproduces_scores_after_scratch_table_cleanup(
    spark, tmp_path, kind, size
):
    data_dir = write_labelled_corpus(tmp_path, size)
    tables = [
        load_text_table(spark, data_dir, name) for name in ("documents", "labels")
    ]
    test_docs = documents(
        spark, [None, "", *(generate_text(99, 80, lang) for lang in ("aa", "bb", "cc"))]
    )
    with temporary_tables(spark):
        model = MODEL_FITTERS[kind](*tables)
        scorer = cli.SCORERS[type(model)]
        expected = collect_sorted(scorer(test_docs, model))
        save_model(spark, model, tmp_path / "model")
    assert len(expected) == 5
    assert (
        collect_sorted(scorer(test_docs, load_model(spark, tmp_path / "model")))
        == expected
    )


@pytest.mark.parametrize(
    "description", [None, '{"kind": "lang', json.dumps({"format": 0})]
)
def test_load_rejects_incomplete_or_outdated_model(spark, tmp_path, description):
    if description is not None:
        (tmp_path / METADATA_FILE).write_text(description)
    with pytest.raises(MissingStageError):
        load_model(spark, tmp_path)


def test_cli_scores_new_corpus_and_does_not_overwrite_model(spark, tmp_path, capsys):
    train_path = write_labelled_corpus(tmp_path / "trusted", 40) + "/documents.parquet"
    unlabelled_rows = [
        (0, generate_text(90, 80, "bb")),
        (1, generate_text(91, 80, "aa")),
        (2, None),
    ]
    crawl_path = (
        write_corpus(tmp_path / "crawl", documents=unlabelled_rows)
        + "/documents.parquet"
    )
    model_path = str(tmp_path / "model")
    scores_path = str(tmp_path / "scores")
    assert cli.main(["fit", "language", train_path, model_path], spark) == 0
    assert cli.main(["fit", "language", crawl_path, model_path], spark) == 1
    assert "exists" in capsys.readouterr().err
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, load_model(spark, model_path), model_path)

    assert cli.main(["score", model_path, crawl_path, scores_path], spark) == 0
    predictions = collect_sorted(spark.read.parquet(scores_path), "doc_id", "lang_pred")
    assert predictions == [(0, "bb"), (1, "aa"), (2, "und")]


def test_quality_model_requires_labels(capsys):
    with pytest.raises(SystemExit):
        cli.main(["fit", "quality", "documents", "model"])
    assert "needs --labels" in capsys.readouterr().err
