"""Tests for rule counts against a Python reference, and for the error bound on learned cutoffs."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    generate_text,
    read,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import simulate_large_cluster, make_df, collect_sorted
from wattsieve.llm import queries
from wattsieve.llm.quality_rules import RuleSettings, apply_quality_rules, binomial_tail
from wattsieve.llm.tables import SCHEMAS


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            n + offset
            for n, t in enumerate(trigrams)
            if trigram_counts[t] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_job_counts_match_reference(spark, corpus):
    actual = collect_sorted(queries.quality_rule_verdicts(spark, corpus))
    docs = read(corpus, "documents")
    expected = sorted(
        (n, *reference_counts(text)) for n, text in zip(docs["doc_id"], docs["text"])
    )
    assert [row[:7] for row in actual] == expected
    assert all(
        is_kept == (not failed and not violations)
        for *_, failed, is_kept, violations in actual
    )


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 1), (0, 90), (3, 200), (10, 200), (200, 200)]
)
def test_binomial_tail_matches_exact_sum(failures, trials):
    terms = [
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
        for k in range(failures + 1)
    ]
    assert binomial_tail(failures, trials, 0.05) == pytest.approx(sum(terms), rel=1e-9)


def test_binomial_tail_handles_large_trial_counts():
    assert binomial_tail(500_000, 10**7, 0.05) == pytest.approx(0.5, abs=1e-3)
    assert binomial_tail(10, 10**7, 0.05) == 0


def make_text_with_symbols(seed, num_symbols):
    return " ".join(
        f"{word}{n}{'#' * int(n < num_symbols)}"
        for n, word in enumerate(generate_text(seed, 60).split())
    )


@pytest.fixture(scope="module")
def judged(spark):
    """Apply the quality rules to strata with different symbol frequencies.

    Symbol-heavy texts are normal in "code". In "mixed" they are rare, but too common to reject.
    """
    rng, rows = np.random.default_rng(0), []
    for stratum, count in (
        ("prose", 300),
        ("code", 300),
        (None, 300),
        ("mixed", 900),
        ("rare", 30),
    ):
        for _ in range(count):
            is_symbol_heavy = stratum == "code" or (
                stratum == "mixed" and rng.random() < 0.08
            )
            rows.append(
                (
                    len(rows),
                    make_text_with_symbols(
                        len(rows), 30 * is_symbol_heavy + rng.integers(3)
                    ),
                    stratum,
                )
            )
    labels = [(doc_id, 1) for doc_id, *_ in rows] + [
        (0, 1),
        (1, None),
        (None, 1),
        (-1, 0),
    ]
    strata = ("prose", "code", None, "mixed", "rare")
    rows += [
        (-n - 1, make_text_with_symbols(0, 31), stratum)
        for n, stratum in enumerate(strata)
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows + rows[-1:] + [(None,)], SCHEMAS["documents"])
    )
    settings = RuleSettings(tolerances=(2.5, 5.0, 8.0))
    with simulate_large_cluster(spark):
        return apply_quality_rules(
            docs, make_df(spark, labels, SCHEMAS["labels"]), settings
        )


def test_cutoffs_are_learned_or_skipped_per_stratum(judged):
    unlabelled_df = judged.verdicts.filter("doc_id < 0 or doc_id is null")
    result_df = unlabelled_df.selectExpr(
        "doc_id", "kept", "array_contains(broken_rules, 'symbols')"
    )
    assert collect_sorted(result_df) == [
        (None, False, False),
        (-5, True, False),
        (-5, True, False),
        (-4, True, False),
        (-3, False, True),
        (-2, True, False),
        (-1, False, True),
    ]


def test_selected_cutoffs_satisfy_bonferroni_corrected_bound(judged):
    cutoffs = {row.stratum: row for row in judged.cutoffs.collect()}
    assert (
        set(cutoffs) == {"prose", "code", None, "mixed"}
        and cutoffs["mixed"].tolerance > 2.5
    )
    for row in cutoffs.values():
        assert binomial_tail(row.lost, row.tested, 0.05) <= 0.05 / (5 * 3)
    high_quality_df = judged.verdicts.filter("doc_id >= 0")
    assert high_quality_df.filter("not kept").count() <= 0.05 * high_quality_df.count()
