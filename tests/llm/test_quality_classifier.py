"""Tests for word vectors, the neural network and quality scores on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_text, read, with_conflicting_columns
from tests.plain_run import pairwise_auc
from tests.support import make_df, collect_sorted
from wattsieve.llm import queries
from wattsieve.llm.network import fit_network
from wattsieve.llm.quality_classifier import (
    QualitySettings,
    fit_quality_classifier,
    score_quality,
)
from wattsieve.llm.random_indexing import fit_word_vectors, pool_word_vectors
from wattsieve.llm.text import TextBatch

LABELS_SCHEMA = "doc_id long, quality int"


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        [
            "the cat sleeps, a cat eats",
            "the dog sleeps, a dog eats",
            "buy $$$ now",
            None,
            generate_text(0),
        ],
    )
    vectors = fit_word_vectors(docs, 1 << 15, 32)
    np.testing.assert_array_equal(
        vectors, fit_word_vectors(docs.repartition(3), 1 << 15, 32)
    )
    cat, dog, symbols, empty = pool_word_vectors(
        TextBatch(pa.array(["cat", "dog", "$$$", ""])), vectors
    )[:, :32]
    assert (
        cat @ dog == pytest.approx(1) and abs(cat @ symbols) < 0.6 and not empty.any()
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = fit_network(features[:2000], labels[:2000], 16, seed=1)
    assert ((network.logits(features[2000:]) > 0) == labels[2000:]).mean() > 0.93


def test_job_scores_are_accurate_and_calibrated_on_held_out_documents(spark, corpus):
    scored = queries.document_quality_scores(spark, corpus).toPandas()
    assert scored["score"].between(0, 1).all() and len(scored) == len(
        read(corpus, "documents")
    )
    assert (scored["predicted"] == (scored["score"] >= 0.5)).all()
    held_out = scored[scored["held_out"]].merge(read(corpus, "labels"))
    assert (held_out["predicted"] == held_out["quality"]).mean() > 0.92
    assert pairwise_auc(held_out["score"], held_out["quality"]) > 0.8
    assert held_out["score"].mean() == pytest.approx(
        held_out["quality"].mean(), abs=0.06
    )


def test_classifier_trained_on_capped_sample_detects_junk_even_late_in_text(spark):
    def make_junk_text(seed, num_words=120):
        return generate_text(seed, num_words).replace(" ", " $$$ ")

    texts = [generate_text(n) if n % 2 else make_junk_text(n) for n in range(200)] + [
        generate_text(1, 400) + make_junk_text(1, 20_000)
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    labels_df = make_df(spark, [(n, n % 2) for n in range(150)], LABELS_SCHEMA)
    classifier = fit_quality_classifier(
        docs, labels_df, QualitySettings(max_labelled=80)
    )
    actual = collect_sorted(
        score_quality(docs, classifier).where("doc_id >= 150"), "doc_id", "predicted"
    )
    assert actual == [(n, n % 2) for n in range(150, 201)]


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([(0, None), (None, 1), (1, 0), (1, 1), (9, 0), (2, 7)], 0.5),
        ([(0, 1), (0, 1), (2, 1)], 0.75),
    ],
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [generate_text(0), "", None])
    scored_df = score_quality(
        docs,
        fit_quality_classifier(docs.union(docs), make_df(spark, labels, LABELS_SCHEMA)),
    )
    assert (
        collect_sorted(scored_df, "score", "predicted")
        == [(pytest.approx(score), 1)] * 3
    )
