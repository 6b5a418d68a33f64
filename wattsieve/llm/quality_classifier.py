"""Text quality classifier: a small calibrated network over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from wattsieve.functions.draws import uniform
from wattsieve.llm.calibration import fit_temperature
from wattsieve.llm.frames import broadcast_model, with_struct_fields
from wattsieve.llm.network import Network, fit_network, sigmoid
from wattsieve.llm.random_indexing import (
    fit_word_vectors,
    pool_word_vectors,
    pooled_width,
)
from wattsieve.llm.text import TextBatch, measure_texts


@dataclass(frozen=True)
class QualitySettings:
    """Embedding table size, network size and labelled sample limit.

    Word vectors are fitted on all texts. The network uses at most ``max_labelled`` labelled
    documents, a fifth of which are held out for temperature calibration.
    """

    word_rows: int = 1 << 15
    dimensions: int = 48
    hidden_units: int = 32
    max_labelled: int = 20_000
    seed: int = 42


@dataclass(frozen=True)
class QualityClassifier:
    """Word vectors, a network over their pooled features, and its calibration temperature."""

    vectors: Broadcast
    network: Network
    temperature: float

    def _judge(self, texts: TextBatch) -> dict:
        scores = sigmoid(
            self.network.logits(pool_word_vectors(texts, self.vectors.value))
            / self.temperature
        )
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    def classify(self, text: Column | str = "text") -> Column:
        """Return a struct of ``score`` (probability of label 1) and ``predicted`` (1 if >= 0.5).

        The result depends only on the full text. Null text scores the same as text with no words.
        """
        return measure_texts(text, self._judge, "score double, predicted int")


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Sample at most ``max_labelled`` rows of ``(id, label, draw, text)``."""
    valid_labels = labels.filter(col("id").isNotNull() & col("label").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    candidates = consistent_labels.join(docs.select("id"), "id", "semi")
    candidates = candidates.withColumn(
        "draw", uniform(settings.seed, "quality sample", "id")
    )
    sample = broadcast(candidates.orderBy("draw", "id").limit(settings.max_labelled))
    return (
        docs.join(sample, "id")
        .groupBy("id", "label", "draw")
        .agg(F.min("text").alias("text"))
    )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    identity: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityClassifier:
    """Fit word vectors on all ``docs`` and train the network on those labelled 0 or 1.

    Null labels, null ids and ids with conflicting labels are ignored. Duplicate ids count once,
    using the text that sorts first. If either class is missing, every text gets the same score,
    which is 0.5 when there are no labelled examples.
    """
    embeddings = fit_word_vectors(docs, settings.word_rows, settings.dimensions, text)
    vectors = broadcast_model(docs.sparkSession, embeddings)

    def extract_features(texts: TextBatch) -> dict:
        return {"features": list(pool_word_vectors(texts, vectors.value))}

    int_labels = labels.select(identity, col(label).cast("int")).toDF("id", "label")
    sample = _sample_labelled_docs(
        docs.select(identity, text).toDF("id", "text"), int_labels, settings
    )
    sample = with_struct_fields(
        sample, measure_texts("text", extract_features, "features array<double>")
    )
    examples = sample.drop("text").toArrow().sort_by("draw").sort_by("label")
    features = (
        pc.list_flatten(examples["features"])
        .to_numpy()
        .reshape(-1, pooled_width(embeddings))
    )
    targets = examples["label"].to_numpy().astype(np.int64)

    is_holdout = np.arange(len(targets)) % 5 == 4
    train_data = features[~is_holdout], targets[~is_holdout]
    network = fit_network(*train_data, settings.hidden_units, settings.seed)
    logits = np.outer(network.logits(features[is_holdout]), [0, 1])
    return QualityClassifier(
        vectors, network, fit_temperature(logits, targets[is_holdout])
    )


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, text: str = "text"
) -> DataFrame:
    """Add ``score`` and ``predicted`` columns, replacing any existing columns with those names."""
    return with_struct_fields(docs, classifier.classify(text))
