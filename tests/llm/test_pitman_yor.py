"""Tests for the Pitman-Yor seating sampler, model fitting and perplexity scoring."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus as texts
from tests.llm.corpus import (
    documents,
    assign_fold,
    generate_text,
    read,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted
from wattsieve.llm import bigrams, queries, queries_sql
from wattsieve.llm.perplexity import score_perplexity
from wattsieve.llm.pitman_yor import PitmanYorSettings, fit_pitman_yor
from wattsieve.llm.seating import draw_tables, log_stirling_numbers

SHORT_CHAIN = PitmanYorSettings(burn_in=0, samples=1)


def enumerate_seatings(num_customers):
    """Return the table sizes for every seating arrangement of ``num_customers`` customers."""
    if num_customers == 0:
        return [[]]
    return [
        [*sizes[:table], sum(sizes[table : table + 1]) + 1, *sizes[table + 1 :]]
        for sizes in enumerate_seatings(num_customers - 1)
        for table in range(len(sizes) + 1)
    ]


def sample_table_counts(num_customers, new_table_weight, discount, num_samples):
    seeds = np.random.default_rng(0).integers(2**64, size=num_samples, dtype=np.uint64)
    return draw_tables(
        np.full(num_samples, num_customers),
        np.full(num_samples, float(new_table_weight)),
        discount,
        seeds,
    )


def test_table_counts_match_enumerated_distribution():
    weights = np.zeros(7)
    for sizes in enumerate_seatings(6):
        weights[len(sizes)] += math.prod(
            1.5 * math.prod(np.arange(1, n) - 0.8) for n in sizes
        )
    frequencies = (
        np.bincount(sample_table_counts(6, 1.5, 0.8, 40_000), minlength=7) / 40_000
    )
    np.testing.assert_allclose(frequencies, weights / weights.sum(), atol=0.01)


@pytest.mark.parametrize("discount", [0.2, 0.6, 0.8])
@pytest.mark.parametrize("opening", [1e-9, 0.1, 5, 40, 100, 3000, 1e9])
def test_table_counts_for_many_customers_approximate_exact_mean_and_std(
    discount, opening
):
    table_counts = np.arange(601)
    log_weights = log_stirling_numbers(600, discount)[600] + table_counts * math.log(
        opening
    )
    probs = (
        np.exp(log_weights - log_weights.max())
        / np.exp(log_weights - log_weights.max()).sum()
    )
    mean = probs @ table_counts
    samples = sample_table_counts(600, opening, discount, 2000)
    assert samples.mean() == pytest.approx(mean, rel=0.06)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (table_counts - mean) ** 2), rel=0.15, abs=0.05
    )


def test_chunking_keeps_texts_intact_and_counts_all_bigrams(monkeypatch):
    monkeypatch.setattr(bigrams, "CHUNK_TOKENS", 200)
    batches = [
        pa.record_batch({"id": [n], "text": [generate_text(n % 3)]}) for n in range(7)
    ]
    ids, chunks = zip(*bigrams.tokenise_chunks(batches))
    assert [chunk_ids.to_pylist() for chunk_ids in ids] == [[0, 1], [2, 3], [4, 5], [6]]
    expected = Counter(
        bigram for n in range(7) for bigram in word_bigrams(generate_text(n % 3))
    )
    merged = bigrams.merge_counts([chunk.pairs()[0] for chunk in chunks])
    assert sorted(merged.counts) == sorted(expected.values())


def word_bigrams(text):
    words = ["", *texts.split_on_whitespace(texts.ascii_lower(text)), ""]
    return list(zip(words, words[1:]))


class ReferenceRestaurant:
    """Textbook Chinese restaurant process Gibbs sampler that reseats one customer at a time."""

    def __init__(self, discount, strength, parent, rng):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.random = rng
        self.sizes = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def weights(self, word):
        parent_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        new_table_weight = (self.strength + self.discount * self.tables) * parent_prob
        return [*(size - self.discount for size in self.sizes[word]), new_table_weight]

    def probability(self, word):
        return sum(self.weights(word)) / (self.strength + self.customers)

    def move(self, word, delta):
        sizes = self.sizes[word]
        cum_weights = np.cumsum(self.weights(word) if delta > 0 else sizes)
        table = int(
            np.searchsorted(cum_weights, self.random.random() * cum_weights[-1])
        )
        tables_before, sizes[table : table + 1] = len(sizes), [
            sum(sizes[table : table + 1]) + delta
        ]
        sizes[:] = filter(None, sizes)
        self.customers, self.tables = (
            self.customers + delta,
            self.tables + len(sizes) - tables_before,
        )
        if len(sizes) != tables_before and not isinstance(self.parent, float):
            self.parent.move(word, delta)


def generate_markov_text(seed):
    """Generate text in which each word is usually one of three successors, else a Zipf draw."""
    rng, words = np.random.default_rng(seed), [0]
    for _ in range(60):
        successor = (7 * words[-1] + rng.integers(3)) % 150
        words.append(successor if rng.random() < 0.7 else rng.zipf(1.3) % 400)
    return " ".join(f"w{word}" for word in words)


def test_scores_match_reference_gibbs_sampler(spark):
    train = [generate_markov_text(n) for n in range(80)]
    test = [generate_markov_text(n) for n in range(80, 90)]
    settings = PitmanYorSettings()
    rng = np.random.default_rng(1)
    train_bigrams = [bigram for text in train for bigram in word_bigrams(text)]
    base_prob = 1 / (len({word for _, word in train_bigrams}) + 1)
    parent = ReferenceRestaurant(
        settings.parent_discount, settings.parent_strength, base_prob, rng
    )
    contexts = defaultdict(
        lambda: ReferenceRestaurant(settings.discount, settings.strength, parent, rng)
    )
    predictions = []
    for sweep in range(25):
        for context, word in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                contexts[context].move(word, delta)
        predictions.append(
            [[contexts[c].probability(w) for c, w in word_bigrams(t)] for t in test]
        )
    expected = np.log10(np.mean(predictions[15:], axis=0)).sum(axis=1)

    model = fit_pitman_yor(documents(spark, train))
    actual = (
        score_perplexity(documents(spark, test), model).toPandas().sort_values("doc_id")
    )
    np.testing.assert_allclose(actual["log10_probability"], expected, rtol=0.02)
    assert model.parents[-1].customers == pytest.approx(parent.customers, rel=0.1)
    assert len({sample.customers for sample in model.parents}) > 1
    assert (actual["log10_probability"] > 0.85 * actual["unigram_log10"]).all()


def test_scores_match_hand_computed_values_for_deterministic_seating(spark):
    # "a b" gives each of the three contexts one customer, and the parent one per word type.
    model = fit_pitman_yor(documents(spark, ["a B"]), SHORT_CHAIN)
    p_unknown = (1 + 3 * 0.6) / 4 / 4
    p_known = 0.4 / 4 + p_unknown
    assert 3 * p_known + p_unknown == pytest.approx(1)
    p_seen = 0.1 + 0.9 * p_known
    p_unseen = 0.9 * p_known
    cases = [
        (1, "A b", p_seen**3),
        (2, "b a", p_unseen**3),
        (3, "new", 0.9 * p_unknown * p_known),
    ]
    cases += [(4, "", p_unseen), (4, "", p_unseen), (None, None, p_unseen)]
    docs = with_conflicting_columns(
        make_df(spark, [case[:2] for case in cases], "doc_id long, text string")
    )
    actual = collect_sorted(
        score_perplexity(docs, model), "doc_id", "log10_probability"
    )
    assert actual == [
        (n, pytest.approx(math.log10(p))) for n, _, p in [cases[-1], *cases[:-1]]
    ]


def test_scores_are_independent_of_sharding(spark):
    docs = documents(
        spark, [generate_markov_text(n) for n in range(30)] + ["hot pair " * 2000]
    )
    scores = [
        score_perplexity(
            df, fit_pitman_yor(df, PitmanYorSettings(**options, burn_in=1, samples=1))
        )
        for df, options in (
            (docs, {}),
            (docs.repartition(3), {"text_bytes_per_shard": 1000}),
        )
    ]
    assert assert_same_rows(*scores) == 31


def test_job_matches_sql_and_excludes_held_out_texts_from_training(spark, corpus):
    scored_df = queries.document_perplexity(spark, corpus)
    ids = read(corpus, "documents")[["doc_id"]]
    training_ids = ids[[assign_fold(doc_id, 7) != 2 for doc_id in ids["doc_id"]]]
    expected = run_sql(queries_sql.UNIGRAM_SCORES, corpus, training_ids=training_ids)
    assert_same_rows(scored_df.select(expected.column_names), expected)
    assert collect_sorted(scored_df.where("not held_out"), "doc_id") == sorted(
        zip(training_ids["doc_id"])
    )
    assert scored_df.where("not (score < 0 and perplexity between 1 and 1e9)").isEmpty()
