"""Language identification with one character-level language model per language.

Each text is assigned the language whose model gives the lowest cross-entropy (bits per character).
It is rejected if its novelty score exceeds that of nearly all held-out texts in known languages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from wattsieve.functions.draws import uniform
from wattsieve.llm.calibration import fit_temperature, log_softmax, fit_upper_threshold
from wattsieve.llm.frames import (
    broadcast_model,
    store,
    with_struct_fields,
    with_key_totals,
)
from wattsieve.llm.kneser_ney import (
    NgramLevel,
    character_ngrams,
    fit_levels,
    probabilities,
)
from wattsieve.llm.text import (
    TextBatch,
    as_text,
    list_array,
    measure_texts,
    segment_sums,
    iter_text_batches,
)
from wattsieve.sources.scratch import temporary_tables

UNDETERMINED = "und"
# Text length, in characters, at which sampling noise affects cross-entropy as much as topic does.
NOISY_LENGTH = 100


@dataclass(frozen=True)
class LanguageSettings:
    """N-gram order, training sample limits and tolerated false rejection rate.

    At most ``max_documents`` whole labelled texts are sampled, balanced across languages as far as
    possible. Two thirds train the models, which keep the ``max_ngrams`` most frequent n-grams in
    total. The rest are held out to calibrate the score and the rejection threshold.
    """

    order: int = 4
    max_documents: int = 9_000
    max_ngrams: int = 1_000_000
    false_rejection_rate: float = 0.001
    seed: int = 42


def _cross_entropies(texts: TextBatch, models: list[list[NgramLevel]], order: int):
    """Return each text's bits per symbol under each model, and its length (0 if no letters)."""
    ngrams = character_ngrams(texts, order)
    lengths = np.diff(ngrams.bounds)
    bits = np.zeros((len(texts), len(models)))
    for model_idx, probs in enumerate(probabilities(models, ngrams.distinct)):
        bits[:, model_idx] = segment_sums(-np.log2(probs)[ngrams.codes], ngrams.bounds)
    return bits / np.maximum(lengths, 1)[:, None], lengths * ngrams.has_letter


def _logits(entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return -entropies * np.sqrt(lengths)[:, None]


def _novelty_score(
    entropies: np.ndarray, lengths: np.ndarray, baselines: np.ndarray
) -> np.ndarray:
    excess = entropies.min(axis=1) - baselines[entropies.argmin(axis=1)]
    return np.nan_to_num(excess) * np.sqrt(lengths / (lengths + NOISY_LENGTH))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted models for ``languages`` and their calibration parameters."""

    languages: tuple[str, ...]
    models: Broadcast
    order: int
    usual_entropies: np.ndarray | None = None
    temperature: float = 1.0
    strangeness_limit: float = math.inf

    def _judge(self, texts: TextBatch) -> dict:
        entropies, lengths = _cross_entropies(texts, self.models.value, self.order)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        min_entropies = np.zeros(len(texts))
        rejected = lengths == 0
        scorable = (lengths > 0) & bool(self.languages)
        if scorable.any():
            entropies = entropies[scorable]
            lengths = lengths[scorable]
            predictions[scorable] = np.array(self.languages, object)[
                entropies.argmin(axis=1)
            ]
            log_probs = log_softmax(_logits(entropies, lengths) / self.temperature)
            scores[scorable], min_entropies[scorable] = np.exp(
                log_probs.max(axis=1)
            ), entropies.min(axis=1)
            novelty = _novelty_score(entropies, lengths, self.usual_entropies)
            rejected[scorable] = novelty > self.strangeness_limit
        min_entropies = np.ma.masked_array(min_entropies, ~scorable)
        return {
            "lang_pred": predictions,
            "score": scores,
            "cross_entropy": min_entropies,
            "rejected": rejected,
        }

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``.

        ``score`` is the probability of the predicted language. A null text, or one with no letters,
        is labelled ``und`` with score 0 and rejected. Any other rejected text still gets its
        closest language. Ties go to the language that sorts first. If no languages were fitted,
        every text is ``und`` and no text containing a letter is rejected.
        """
        schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        return measure_texts(text, self._judge, schema)


def _balanced_sample(labelled_df: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Sample distinct ``(language, text)`` rows; ``calibrates`` flags every third per language."""
    keyed_df = labelled_df.withColumn("key", xxhash64("language", "text"))
    counts_df = with_key_totals(
        store(keyed_df.select("language", "key").distinct()), "language", "key"
    )
    sort_key = uniform(settings.seed, "language sample", "key") * (col("n_rows") - 1)
    sample_df = counts_df.orderBy(sort_key, "key").limit(settings.max_documents)
    row_number = F.row_number().over(Window.partitionBy("language").orderBy("key"))
    sample_df = sample_df.select("key", (row_number % 3 == 0).alias("calibrates"))
    return keyed_df.join(broadcast(sample_df), "key").distinct()


def _count_ngrams(order: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            for _, texts in iter_text_batches(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                unique_ngrams, codes, _, _ = character_ngrams(texts, order)
                symbols = unique_ngrams.astype(np.int32).ravel()
                n_rows = len(unique_ngrams)
                ngrams = list_array(symbols, np.arange(n_rows + 1) * order)
                columns = [
                    pa.repeat(language, n_rows),
                    ngrams,
                    pa.array(np.bincount(codes)),
                ]
                yield pa.record_batch(columns, names=["language", "ngram", "n"])


def _fit_models(train_df: DataFrame, settings: LanguageSettings) -> LanguageIdentifier:
    schema = "language string, ngram array<int>, n bigint"
    counts_df = train_df.mapInArrow(partial(_count_ngrams, settings.order), schema)
    counts_df = store(counts_df.groupBy("language", "ngram").agg(F.sum("n").alias("n")))
    if counts_df.count() > settings.max_ngrams:
        counts_df = counts_df.orderBy(desc("n"), "language", "ngram").limit(
            settings.max_ngrams
        )
    table, models = counts_df.toArrow(), {}
    for language in sorted(table["language"].unique().to_pylist()):
        lang_counts = table.filter(pc.equal(table["language"], language))
        ngrams = pc.list_flatten(lang_counts["ngram"]).to_numpy().astype(np.uint64)
        models[language] = fit_levels(
            ngrams.reshape(-1, settings.order), lang_counts["n"].to_numpy()
        )
    models_broadcast = broadcast_model(train_df.sparkSession, list(models.values()))
    return LanguageIdentifier(tuple(models), models_broadcast, settings.order)


def _calibrate_identifier(
    identifier: LanguageIdentifier, holdout_df: DataFrame, rejection_rate: float
):
    models = identifier.models
    order = identifier.order
    languages = identifier.languages

    def compute_entropies(texts: TextBatch) -> dict:
        entropies, lengths = _cross_entropies(texts, models.value, order)
        return {"entropies": entropies.tolist(), "length": lengths}

    schema = "entropies array<double>, length bigint"
    scored_df = with_struct_fields(
        holdout_df, measure_texts("text", compute_entropies, schema)
    )
    rows = scored_df.filter(
        col("language").isin(*languages) & (col("length") > 0)
    ).drop("text")
    if not (rows := sorted(rows.collect(), key=lambda row: row.key)):
        return replace(identifier, usual_entropies=np.full(len(languages), np.nan))
    entropies = np.array([r.entropies for r in rows])
    lengths = np.array([r.length for r in rows])
    labels = np.array([languages.index(row.language) for row in rows])
    entropies_by_lang = [entropies[labels == i, i] for i in range(len(languages))]
    baselines = np.array(
        [np.median(values) if len(values) else np.nan for values in entropies_by_lang]
    )
    return replace(
        identifier,
        usual_entropies=baselines,
        temperature=fit_temperature(_logits(entropies, lengths), labels),
        strangeness_limit=fit_upper_threshold(
            _novelty_score(entropies, lengths, baselines), rejection_rate
        ),
    )


def fit_language_identifier(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text: str = "text",
    label: str = "lang",
) -> LanguageIdentifier:
    """Fit a language identifier on a bounded sample of labelled texts that contain a letter.

    Texts are deduplicated per label, and all other columns are ignored.
    """
    labelled_df = docs.select(col(label).cast("string"), as_text(text)).toDF(
        "language", "text"
    )
    labelled_df = labelled_df.filter(
        col("language").isNotNull() & col("text").rlike(r"\p{L}")
    )
    with temporary_tables(docs.sparkSession):
        sample_df = store(_balanced_sample(labelled_df, settings))
        identifier = _fit_models(sample_df.filter(~col("calibrates")), settings)
        return _calibrate_identifier(
            identifier, sample_df.filter("calibrates"), settings.false_rejection_rate
        )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add the ``LanguageIdentifier.identify`` fields, replacing columns with the same names."""
    return with_struct_fields(docs, identifier.identify(text))


def drop_unidentified(
    docs: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Drop the rows that the identifier rejects, leaving all columns unchanged."""
    return docs.filter(~identifier.identify(text)["rejected"])
