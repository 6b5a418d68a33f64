"""Random indexing word vectors (Kanerva et al., 2000) and pooling into document vectors.

Each word has a fixed random index vector with one +1 and one -1. Its context vector is the sum of
its neighbours' index vectors over the corpus. Words are hashed into a fixed number of rows, so the
table size is independent of the vocabulary size and there are no out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattsieve.llm.text import (
    WORD_AND_PUNCTUATION_CLASSES,
    TextBatch,
    as_text,
    list_array,
    splitmix64,
    iter_text_batches,
)


def _tokenise(texts: TextBatch):
    """Tokenise texts, preserving case and punctuation runs because they signal text quality."""
    return texts.words(WORD_AND_PUNCTUATION_CLASSES, fold_case=False)


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(n_buckets)).astype(np.int64)


def _index_vector_positions(
    hashes: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two distinct positions of the +1 and -1 entries in each word's index vector."""
    offset, positive_idx = np.divmod(
        _hash_to_bucket(splitmix64(hashes), dimensions * (dimensions - 1)), dimensions
    )
    return positive_idx, (positive_idx + offset + 1) % dimensions


def _sum_neighbours(rows: int, dimensions: int, batches) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(rows * dimensions, np.int64)
    for batch in batches:
        for _, texts in iter_text_batches(batch["text"]):
            words = _tokenise(texts)
            hashes = words.spelling_hashes()
            bigram_starts = np.flatnonzero(words.remaining() > 1)
            left = words.codes[bigram_starts]
            right = words.codes[bigram_starts + 1]
            row_starts = _hash_to_bucket(hashes, rows) * dimensions
            for sign, positions in zip(
                (1, -1), _index_vector_positions(hashes, dimensions)
            ):
                np.add.at(sums, row_starts[left] + positions[right], sign)
                np.add.at(sums, row_starts[right] + positions[left], sign)
    sums = sums.reshape(rows, dimensions)
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    vectors = list_array(
        sums[nonzero_rows].ravel(), np.arange(len(nonzero_rows) + 1) * dimensions
    )
    yield pa.record_batch({"row": nonzero_rows, "sums": vectors})


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)


def fit_word_vectors(
    docs: DataFrame, rows: int, dimensions: int, text_col: str = "text"
) -> np.ndarray:
    """Fit a ``rows`` by ``dimensions`` matrix of unit-length word vectors on the full corpus.

    Integer sums make the result independent of partitioning. The common component, which comes
    from all words co-occurring with the most frequent ones, is removed.
    """
    texts = docs.select(as_text(text_col).alias("text"))
    sum_neighbours = partial(_sum_neighbours, rows, dimensions)
    partial_sums = texts.mapInArrow(sum_neighbours, "row bigint, sums array<bigint>")
    sum_exprs = [F.sum(col("sums")[dim]).alias(str(dim)) for dim in range(dimensions)]
    table = partial_sums.groupBy("row").agg(*sum_exprs).toArrow()
    vectors = np.zeros((rows, dimensions))
    vectors[table["row"].to_numpy()] = np.column_stack(
        [c.to_numpy() for c in table.columns[1:]]
    )
    mean_direction = _l2_normalise(vectors.sum(axis=0))
    return _l2_normalise(
        vectors - np.outer(vectors @ mean_direction, mean_direction)
    ).astype(np.float32)


def pooled_width(vectors: np.ndarray) -> int:
    """Return the output dimension of ``pool_word_vectors``."""
    return 2 * vectors.shape[1] + 2


def pool_word_vectors(texts: TextBatch, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into mean, stddev, norm of the mean and log1p word count.

    Repetitive texts have a large norm and a low standard deviation. Texts without words get zeros.
    """
    words = _tokenise(texts)
    pooled = np.zeros((len(texts), pooled_width(vectors)))
    rows = _hash_to_bucket(words.spelling_hashes(), len(vectors))[words.codes]
    for features, doc_rows in zip(pooled, np.split(rows, words.bounds[1:-1])):
        if len(doc_rows):
            unique_rows, counts = np.unique(doc_rows, return_counts=True)
            embeddings = vectors[unique_rows].astype(np.float64)
            weights = counts / len(doc_rows)
            mean = weights @ embeddings
            stddev = np.sqrt(
                np.maximum(weights @ (embeddings * embeddings) - mean * mean, 0)
            )
            features[:] = np.concatenate(
                [mean, stddev, [np.sqrt(mean @ mean), np.log1p(len(doc_rows))]]
            )
    return pooled
