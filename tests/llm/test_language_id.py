"""Test character n-gram models against a reference, and language ID on held-out texts."""

import math
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    assign_fold,
    generate_text,
    read,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted
from wattsieve.llm import language_id, queries
from wattsieve.llm.calibration import fit_temperature, fit_upper_threshold
from wattsieve.llm.kneser_ney import character_ngrams, fit_levels, probabilities
from wattsieve.llm.language_id import (
    LanguageSettings,
    fit_language_identifier,
    identify_languages,
)
from wattsieve.llm.text import TextBatch

LABELLED_SCHEMA = "text string, lang string"


def decode_ngrams(ngrams):
    return ["".join(map(chr, row)) for row in ngrams]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    backoff_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    discounted_count = max(counts[ngram] - discount, 0)
    return (
        (discounted_count + discount * len(context_counts) * backoff_prob)
        / sum(context_counts)
        if context_counts
        else backoff_prob
    )


def test_extracts_lowercase_letter_ngrams_per_document():
    ngrams = character_ngrams(
        TextBatch(pa.array(["", "  Éa, 12 b", "?", "\u0301", "C"])), 3
    )
    assert decode_ngrams(ngrams.distinct[ngrams.codes]) == [
        *("  é", " éa", "éa ", "a b", " b "),
        *("  \u0301", " \u0301 "),
        *("  c", " c "),
    ]
    assert ngrams.bounds.tolist() == [0, 0, 5, 5, 7, 9]
    assert ngrams.has_letter.tolist() == [False, True, False, False, True]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_probabilities_match_recursive_kneser_ney_definition(order):
    train = character_ngrams(TextBatch(pa.array([generate_text(1, 60)])), order)
    test = character_ngrams(TextBatch(pa.array([generate_text(2, 10) + " xyz"])), order)
    (actual,) = probabilities(
        [fit_levels(train.distinct, np.bincount(train.codes))], test.distinct
    )
    counts = Counter(decode_ngrams(train.distinct[train.codes]))
    np.testing.assert_allclose(
        actual,
        [
            reference_probability(counts, ngram)
            for ngram in decode_ngrams(test.distinct)
        ],
    )


def test_calibration_fits_temperature_and_upper_threshold():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(np.outer(3 * logits, [0, 1]), labels) == pytest.approx(
        3, rel=0.1
    )
    assert fit_upper_threshold(np.arange(1.0, 100), 0.05) == 95
    assert fit_upper_threshold(np.array([1.0, 2, 3]), 0.1) == pytest.approx(5)
    assert fit_upper_threshold(np.ones(3), 0.1) == math.inf


def test_query_identifies_languages_of_held_out_documents(spark, corpus):
    predictions = (
        queries.document_languages(spark, corpus)
        .toPandas()
        .merge(read(corpus, "documents"))
    )
    assert predictions["held_out"].tolist() == [
        assign_fold(doc_id, 3) == 1 for doc_id in predictions["doc_id"]
    ]
    has_letter = [any(map(str.isalpha, text or "")) for text in predictions["text"]]
    assert (predictions["lang_pred"] != "und").tolist() == has_letter
    assert predictions["score"].between(0, 1).all()
    held_out = predictions[predictions["held_out"]].dropna(subset="lang")
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.98 and not held_out[
        "rejected"
    ].any()


def test_rejects_unknown_script_and_keeps_known_languages(spark):
    rows = [
        (generate_text(n, 5 + n, lang), lang)
        for n in range(90)
        for lang in ("aa", "bb")
    ]
    rows += [(generate_text(0, 300, "cc"), None), (None, "cc"), ("123", "cc")] + [
        rows[0]
    ] * 200
    identifier = fit_language_identifier(make_df(spark, rows, LABELLED_SCHEMA))
    assert identifier.languages == ("aa", "bb")
    texts = [
        generate_text(500),
        generate_text(501, 3, "bb").upper(),
        generate_text(502, 50, "cc"),
        None,
        "4 2",
    ]
    texts += [generate_text(503, 300, "bb") + " " + generate_text(504, 30_000)]
    docs = with_conflicting_columns(documents(spark, texts))
    predictions = collect_sorted(
        identify_languages(docs, identifier), "doc_id", "lang_pred", "rejected"
    )
    assert predictions.pop(2)[1:] in {("aa", True), ("bb", True)}
    assert predictions == [
        (0, "aa", False),
        (1, "bb", False),
        (3, "und", True),
        (4, "und", True),
        (5, "aa", False),
    ]
    filtered_df = language_id.drop_unidentified(docs, identifier)
    assert collect_sorted(filtered_df) == collect_sorted(
        docs.where("doc_id in (0, 1, 5)")
    )


def test_capped_sample_keeps_rare_languages_and_ties_break_alphabetically(spark):
    rows = [(generate_text(n), "aa") for n in range(200)] + [
        (generate_text(0, 80, "bb"), lang) for lang in "yx"
    ]
    settings = LanguageSettings(max_documents=8, max_ngrams=600)
    identifier = fit_language_identifier(
        make_df(spark, rows, LABELLED_SCHEMA), settings
    )
    assert sum(len(levels[-1].ngrams) for levels in identifier.models.value) == 600
    identifier = fit_language_identifier(
        make_df(spark, rows, LABELLED_SCHEMA), LanguageSettings(max_documents=8)
    )
    predictions = identify_languages(
        documents(spark, [generate_text(1, 80, "bb")]), identifier
    )
    assert collect_sorted(predictions, "lang_pred", "score") == [
        ("x", pytest.approx(0.5, abs=0.15))
    ]


def test_without_labels_rejects_only_texts_with_no_letters(spark):
    docs = documents(spark, ["word", "1"])
    predictions = identify_languages(docs, fit_language_identifier(docs))
    assert collect_sorted(predictions, "lang_pred", "score", "rejected") == [
        ("und", 0, False),
        ("und", 0, True),
    ]
