"""Jobs with a ``(spark, data_dir)`` signature that run the text operators on full tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from wattsieve.llm.decontamination import find_contamination
from wattsieve.llm.language_id import fit_language_identifier, identify_languages
from wattsieve.llm.minhash import MinHashSettings
from wattsieve.llm.mixing import plan_mix, cyclic_weights
from wattsieve.llm.near_duplicates import near_duplicate_groups
from wattsieve.llm.perplexity import score_perplexity
from wattsieve.llm.pitman_yor import fit_pitman_yor
from wattsieve.llm.quality_classifier import fit_quality_classifier, score_quality
from wattsieve.llm.quality_rules import apply_quality_rules
from wattsieve.llm.tables import in_fold, load_text_table

# Mixing weights, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor language model trained on six of seven folds.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is an add-one
    smoothed unigram baseline. The ``held_out`` fold shows how both perform on unseen text.
    """
    docs = load_text_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = fit_pitman_yor(docs.filter(~held_out))
    return score_perplexity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.parents[0].train_tokens).cast("long").alias("train_tokens"),
        col("unigram_log10").alias("base_score"),
        col("log10_probability").alias("score"),
        "perplexity",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% five-word shingle similarity and keep one per group."""
    docs = load_text_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHashSettings(threshold=0.85)).drop(
        "occurrences"
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a source mix with the corpus's word count and report the words used per document.

    Upsampling is capped at three times each source's size.
    """
    docs = load_text_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)).usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and flag overlaps of 5% or more.

    ``items_sha256`` is the digest of the comma-separated ids of the matched items.
    """
    docs = load_text_table(spark, data_dir, "documents")
    return find_contamination(
        docs, load_text_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, excluding the ``held_out`` third's labels from training."""
    docs = load_text_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    labels = load_text_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = score_quality(docs, fit_quality_classifier(docs, labels))
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))


def _format_secret_spans(secrets: Column) -> Column:
    spans = transform(
        secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(spans, ",")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules calibrated to a false rejection rate of at most 5% per language."""
    docs, labels = (
        load_text_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    verdicts = apply_quality_rules(docs, labels).verdicts.drop("n_lines", "n_capitals")
    return verdicts.withColumn("broken_rules", array_join("broken_rules", ","))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` third from training."""
    docs = load_text_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    output_cols = "lang_pred", "score", "cross_entropy", "rejected"
    return predictions.select("doc_id", held_out.alias("held_out"), *output_cols)
