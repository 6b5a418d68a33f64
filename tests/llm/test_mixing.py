"""Tests for source mixing: per-source targets, weighted interleaving and the word budget."""

import numpy as np
import pytest

from tests.llm.corpus import read, split_on_whitespace, with_conflicting_columns
from tests.support import simulate_large_cluster, make_df, collect_sorted
from wattsieve.llm import queries
from wattsieve.llm.mixing import MixSettings, explicit_weights, plan_mix, cyclic_weights

DOCS_SCHEMA = "doc_id long, source string, text string"


def make_source_docs(spark, **sizes_by_source):
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (n, None if source == "null" else source, "w " * size)
        for n, (source, size) in enumerate(doc_specs)
    ]
    return make_df(spark, rows, DOCS_SCHEMA)


def test_explicit_weights_support_many_sources(spark):
    assign_weights = explicit_weights(
        {None: 0.5, **{f"s{n}": n for n in range(1000)}}, others=7
    )
    weighted_df = assign_weights(
        make_df(spark, [(None,), ("s0",), ("s999",), ("unlisted",)], "source string")
    )
    assert collect_sorted(weighted_df) == [
        (None, 0.5),
        ("s0", 0),
        ("s999", 999),
        ("unlisted", 7),
    ]


def test_redistributes_unused_budget_from_small_sources(spark):
    # The weights of B, a, b and null are 5, 2, 1 and 5. Of the 1,000-word budget, B is capped at 30
    # and then "a" at 180, which leaves 790 for the other two.
    docs = make_source_docs(spark, a=[10] * 6, B=[10], b=[10] * 43, null=[10] * 50)
    usage = plan_mix(docs, cyclic_weights([5, 2, 1])).usage().join(docs, "doc_id")
    assert collect_sorted(
        usage.groupBy("source", "source_size", "target").sum("taken")
    ) == [
        (None, 500, pytest.approx(790 * 5 / 6), 660),
        ("B", 10, 30, 30),
        ("a", 60, 180, 180),
        ("b", 430, pytest.approx(790 / 6), 130),
    ]


def test_interleaves_sources_by_weight_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    weights = {"hot": 1, "mid": 2, "low": 1}
    doc_counts = {"hot": 600, "mid": 150, "low": 100, "unwanted": 20}
    docs = make_source_docs(
        spark,
        **{source: rng.integers(1, 20, n).tolist() for source, n in doc_counts.items()},
    )
    settings = MixSettings(budget_words=6000)
    with simulate_large_cluster(spark):
        mixed_df = plan_mix(
            docs.repartition(5), explicit_weights(weights), settings
        ).mix(docs)
        mixed_pdf = mixed_df.toPandas().sort_values("mix_position")
    assert collect_sorted(
        plan_mix(docs, explicit_weights(weights), settings).mix(docs)
    ) == collect_sorted(mixed_df)

    assert mixed_pdf["mix_position"].tolist() == list(range(1, len(mixed_pdf) + 1))
    word_counts = mixed_pdf["text"].str.len() // 2
    virtual_finish_times = word_counts.groupby(
        mixed_pdf["source"]
    ).cumsum() / mixed_pdf["source"].map(weights)
    assert (
        virtual_finish_times.is_monotonic_increasing
        and 6000 - 20 < word_counts.sum() <= 6000
    )
    assert mixed_pdf.groupby("source")["epoch"].max().to_dict() == {
        "hot": 1,
        "low": 2,
        "mid": 2,
    }
    assert not mixed_pdf[mixed_pdf["source"] == "hot"]["doc_id"].is_monotonic_increasing


def test_fills_target_shortfall_with_shorter_documents(spark):
    docs = make_source_docs(
        spark, null=[5000] * 30 + [60] * 5 + [2] * 100, web=[10] * 100
    )

    def build_mix(**settings):
        plan = plan_mix(
            docs, explicit_weights({}, 1), MixSettings(budget_words=600, **settings)
        )
        pdf = plan.mix(docs).fillna("books").toPandas()
        pdf["size"] = pdf["text"].str.len() // 2
        return pdf.sort_values("mix_position", ignore_index=True)

    baseline_pdf = build_mix(tolerated_shortfall=1)
    filled_pdf = build_mix(tolerated_shortfall=0)
    assert baseline_pdf.query("source == 'books'")["size"].sum() < 150
    assert filled_pdf.groupby("source")["size"].sum().to_dict() == {
        "books": 300,
        "web": 300,
    }
    assert filled_pdf.groupby("source")["size"].cumsum().is_monotonic_increasing
    assert (filled_pdf.groupby("doc_id").cumcount() + 1 == filled_pdf["epoch"]).all()
    with simulate_large_cluster(spark):
        assert build_mix(tolerated_shortfall=0).equals(filled_pdf)


def test_handles_edge_case_rows_and_budget_exceeding_available_words(spark):
    rows = [
        (1, "s", "a b"),
        (1, "s", "a b"),
        (1, "s", "c"),
        (None, None, "d"),
        (2, "t", None),
        (3, "s", " "),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA))
    plan = plan_mix(
        docs, explicit_weights({}, others=1), MixSettings(budget_words=99, max_epochs=2)
    )
    assert collect_sorted(plan.usage()) == [
        (None, 1, 1, 2, 2, 2),
        (1, 1, 5, 10, 2, 2),
        (1, 2, 5, 10, 4, 2),
        (1, 2, 5, 10, 4, 2),
        (2, 0, 0, 0, 0, 0),
        (3, 0, 5, 10, 0, 0),
    ]
    mixed_df = plan.mix(docs)
    assert mixed_df.columns == [*docs.columns, "epoch", "mix_position"]
    non_blank_df = docs.where("trim(text) != ''")
    assert collect_sorted(mixed_df.drop("epoch", "mix_position")) == collect_sorted(
        non_blank_df.union(non_blank_df)
    )


def test_query_samples_each_source_close_to_target(spark, corpus):
    usage = (
        queries.source_mix_usage(spark, corpus)
        .toPandas()
        .merge(read(corpus, "documents"))
    )
    assert usage["size"].tolist() == [
        len(split_on_whitespace(text)) for text in usage["text"]
    ]
    assert (usage["taken"] == usage["copies"] * usage["size"]).all() and usage[
        "copies"
    ].max() <= 3
    by_source = usage.groupby("source", dropna=False)
    assert by_source["target"].first().sum() == pytest.approx(usage["size"].sum())
    assert (
        by_source["target"].first() - by_source["taken"].sum() < by_source["size"].max()
    ).all()
    shortfall = usage["target"] - by_source["taken"].transform("sum")
    would_fit = (usage["copies"] < 3) & usage["size"].between(1, shortfall)
    assert not (would_fit & (shortfall > 0.01 * usage["target"])).any()
    assert 0 <= usage["size"].sum() - usage["taken"].sum() < usage["size"].max()
