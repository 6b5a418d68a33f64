"""Rule-based quality filtering with a statistical bound on the false rejection rate.

Acceptable levels of symbols or duplicate lines vary by language and source, so cutoffs are
calibrated per stratum using Learn then Test (Angelopoulos et al., 2021):

1. Estimate each signal's mean and standard deviation on a quarter of the documents labelled good.
   Each tolerance defines a candidate rule set that rejects a document if any z-score exceeds it.
2. Test every candidate on the remaining good documents with an exact binomial test, applying a
   Bonferroni correction for the number of candidates and strata.
3. Select the strictest passing candidate for each stratum, if there is one.

If the labelled documents are a random sample, then at the configured confidence level the learned
rules stay within the target false rejection rate in every stratum.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count_if,
    explode,
    greatest,
    lit,
    size,
    struct,
    try_divide,
)

from wattsieve.functions.draws import uniform
from wattsieve.functions.frames import alias_columns, true_condition_names
from wattsieve.functions.skew import join_lookup
from wattsieve.llm.frames import null_safe_key, store, with_struct_fields
from wattsieve.llm.text import (
    NON_NEWLINE_MASK,
    TextBatch,
    WordBatch,
    factorize,
    measure_texts,
    segment_ids,
    segment_sums,
)

SYMBOL_MASK = bytes(byte in b"#*$%&|<>" for byte in range(256))
UPPERCASE_MASK = bytes(chr(byte) in string.ascii_uppercase for byte in range(256))
UTF8_CONTINUATION_MASK = bytes(byte >> 6 == 2 for byte in range(256))
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Signal name -> (numerator column, denominator column, minimum standard deviation).
SIGNALS = {
    "word_length": ("word_chars", "n_words", 0.2),
    "symbols": ("n_symbols", "n_words", 0.01),
    "capitals": ("n_capitals", "word_chars", 0.01),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.02),
    "repeated_words": ("n_repeat_words", "n_words", 0.02),
}


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds for the two fixed rules, calibration targets and candidate z-score tolerances."""

    min_words: int = 50
    max_repeat_percent: int = 50
    false_rejection_rate: float = 0.05
    confidence: float = 0.95
    tolerances: tuple[float, ...] = (5.0, 8.0, 12.0, 20.0)
    seed: int = 42


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    codes = factorize(keys)[1]
    return (np.bincount(codes) > 1)[codes]


def _repeated_word_mask(words: WordBatch) -> np.ndarray:
    """Flag words that belong to a trigram occurring more than once in the same text."""
    starts = np.flatnonzero(words.remaining() >= 3)
    codes = words.codes
    vocab_size = len(words.spellings)
    bigrams = (
        segment_ids(words.bounds)[starts] * vocab_size + codes[starts]
    ) * vocab_size + codes[starts + 1]
    bigrams = factorize(bigrams)[1].astype(np.int64)
    candidates = np.flatnonzero((np.bincount(bigrams) > 1)[bigrams])
    starts = starts[candidates][
        _is_repeated(bigrams[candidates] * vocab_size + codes[starts[candidates] + 2])
    ]
    repeated = np.zeros(len(codes), bool)
    repeated[starts[:, None] + np.arange(3)] = True
    return repeated


def _compute_counts(texts: TextBatch) -> dict:
    words = texts.words(fold_case=False)
    lines = texts.words(NON_NEWLINE_MASK, fold_case=False)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    distinct_lines = factorize(
        (segment_ids(lines.bounds) << 32 | lines.codes)[has_words]
    )[0]
    n_lines = segment_sums(has_words, lines.bounds)
    word_bytes = segment_sums(words.ends - words.starts, words.bounds)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": word_bytes
        - segment_sums(texts.classes(UTF8_CONTINUATION_MASK), texts.bounds),
        "n_symbols": segment_sums(texts.classes(SYMBOL_MASK), texts.bounds),
        "n_dup_lines": n_lines
        - np.bincount(distinct_lines >> 32, minlength=len(texts)),
        "n_repeat_words": segment_sums(_repeated_word_mask(words), words.bounds),
        "n_lines": n_lines,
        "n_capitals": segment_sums(texts.classes(UPPERCASE_MASK), texts.bounds),
    }


def text_counts(text: Column | str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` computed over the full text, all 0 for null input.

    Words are whitespace-delimited and case-sensitive. Blank lines are ignored, and a line is a
    duplicate if it equals an earlier one. A word is repeated if it is part of a recurring trigram.
    """
    return measure_texts(
        text, _compute_counts, ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    )


def binomial_tail(failures: int, trials: int, rate: float) -> float:
    """Return the exact binomial CDF, ``P(X <= failures)``.

    Terms more than 40 standard deviations from the largest one underflow, so they are skipped.
    """
    peak = min(failures, int((trials + 1) * rate))
    radius = int(40 * math.sqrt(trials * rate * (1 - rate))) + 1000
    counts = range(max(0, peak - radius), min(failures, peak + radius) + 1)

    def pmf(count: int) -> float:
        log_comb = (
            math.lgamma(trials + 1)
            - math.lgamma(count + 1)
            - math.lgamma(trials - count + 1)
        )
        return math.exp(
            log_comb + count * math.log(rate) + (trials - count) * math.log1p(-rate)
        )

    return min(1.0, math.fsum(map(pmf, counts)))


def _signal(name: str) -> Column:
    return try_divide(*SIGNALS[name][:2])


def _deviation(name: str) -> Column:
    return F.abs(_signal(name) - col(f"{name}_mean")) / col(f"{name}_spread")


def _propose_cutoffs(good_docs: DataFrame) -> DataFrame:
    """Compute signal statistics per stratum, rounded so summation order can't affect cutoffs."""
    moments = {}
    for name, (_, _, min_stddev) in SIGNALS.items():
        moments[f"{name}_mean"] = F.round(avg(_signal(name)), 6)
        stddev = F.round(F.stddev(_signal(name)), 6)
        moments[f"{name}_spread"] = greatest(stddev, lit(min_stddev))
    return good_docs.groupBy("stratum").agg(*alias_columns(**moments))


def _certify_cutoffs(good_docs: DataFrame, settings: RuleSettings) -> DataFrame:
    is_train = uniform(settings.seed, "rule proposals", "id") < 0.25
    signal_stats = store(_propose_cutoffs(good_docs.filter(is_train)))
    n_strata = signal_stats.count()
    calibration_df = join_lookup(
        good_docs.filter(~is_train),
        signal_stats,
        ["stratum"],
        "id",
        lookup_rows=n_strata,
    )
    calibration_df = calibration_df.withColumn(
        "tolerance", explode(lit(list(settings.tolerances)))
    )
    is_rejected = greatest(*map(_deviation, SIGNALS)) > col("tolerance")
    agg_exprs = alias_columns(lost=count_if(is_rejected), tested=F.count("*"))
    rejection_counts = calibration_df.groupBy("stratum", "tolerance").agg(*agg_exprs)

    def compute_p_values(n_rejected: pa.Array, n_tested: pa.Array) -> pa.Array:
        cases = zip(n_rejected.to_pylist(), n_tested.to_pylist())
        return pa.array(
            [binomial_tail(*case, settings.false_rejection_rate) for case in cases]
        )

    alpha = (1 - settings.confidence) / (max(n_strata, 1) * len(settings.tolerances))
    passed_df = rejection_counts.filter(
        arrow_udf(compute_p_values, "double")("lost", "tested") <= alpha
    )
    strictest = F.min(struct("tolerance", "lost", "tested")).alias("strictest")
    selected_df = (
        passed_df.groupBy("stratum").agg(strictest).select("stratum", "strictest.*")
    )
    return selected_df.join(signal_stats, "stratum")


@dataclass(frozen=True)
class RuleResult:
    """Per-document ``verdicts`` and the ``cutoffs`` of each stratum that has learned rules."""

    verdicts: DataFrame
    cutoffs: DataFrame


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    settings: RuleSettings = RuleSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
) -> RuleResult:
    """Return each row's id, ``COUNT_FIELDS``, ``base_failed``, ``kept`` and ``broken_rules``.

    ``base_failed`` flags texts that are too short or repetitive, including null and empty ones.
    They are always rejected and are excluded from the false rejection bound. A document is good if
    all its non-null labels are 1, and duplicate rows count once in calibration. Null is a separate
    stratum. A stratum with too few good documents to reach significance gets no learned rules.
    Values equal to a cutoff pass. Other columns are ignored.
    """
    input_df = docs.select(id_col, null_safe_key(stratum_col), text_col).toDF(
        "id", "stratum", "text"
    )
    is_short = col("n_words") < settings.min_words
    is_repetitive = 100 * col("n_repeat_words") > settings.max_repeat_percent * col(
        "n_words"
    )
    counts_df = with_struct_fields(input_df, text_counts("text")).drop("text")
    counts_df = store(counts_df.withColumn("base_failed", is_short | is_repetitive))

    doc_labels = (
        labels.groupBy(id_col)
        .agg(F.min(col(label_col).cast("int")))
        .toDF("id", "label")
    )
    good_docs = counts_df.filter(~col("base_failed")).join(
        doc_labels.filter("label = 1"), "id", "semi"
    )
    cutoffs = store(_certify_cutoffs(store(good_docs.distinct()), settings))

    violations = true_condition_names(
        {name: _deviation(name) > col("tolerance") for name in SIGNALS}
    )
    verdicts = join_lookup(counts_df, cutoffs, ["stratum"], "id", "left").select(
        col("id").alias(id_col),
        *COUNT_FIELDS,
        "base_failed",
        *alias_columns(
            kept=~col("base_failed") & (size(violations) == 0), broken_rules=violations
        ),
    )
    return RuleResult(verdicts, cutoffs.withColumn("stratum", col("stratum.part0")))
