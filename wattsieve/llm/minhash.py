"""Text shingling, MinHash signatures and LSH banding."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import Column

from wattsieve.llm.text import (
    TextBatch,
    sizes_to_offsets,
    list_array,
    measure_texts,
    splitmix64,
    sorted_distinct,
    window_hashes,
)


@dataclass(frozen=True)
class MinHashSettings:
    """Jaccard similarity threshold and recall settings for near-duplicate detection.

    The band count and minimum signature agreement are derived from ``miss_rate``, which bounds each
    stage's false negative rate for pairs at the threshold. More similar pairs have a lower rate.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rows_per_band: int = 6
    miss_rate: float = 1e-6
    seed: int = 42
    docs_per_block: int = 512
    shingles_per_block: int = 500_000

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    def bands(self) -> int:
        """Return the number of LSH bands per signature."""
        band_miss_prob = 1 - self.threshold**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_rate) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )

    def least_agreement(self) -> int:
        """Return how many MinHash values must match before two shingle sets are compared."""
        n_hashes, pmf = self.bands() * self.rows_per_band, np.ones(1)
        for _ in range(n_hashes):
            pmf = np.convolve(pmf, [1 - self.threshold, self.threshold])
        return sum(1 for tail_prob in accumulate(pmf) if tail_prob <= self.miss_rate)

    def are_similar(self, overlap, left_size, right_size):
        """Check the Jaccard threshold using integer arithmetic. Accepts Columns or arrays."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            overlap * ratio.denominator
            >= (left_size + right_size - overlap) * ratio.numerator
        )


def _shingle_sets(texts: TextBatch, width: int) -> list[np.ndarray]:
    """Return each text's sorted shingle hashes. A text under ``width`` words is one shingle."""
    words = texts.words()
    hashes, shingle_sets = words.hashes(), []
    shingles = window_hashes(hashes, width)
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= width:
            shingle_sets.append(sorted_distinct(shingles[start : end - width + 1]))
        else:
            shingle_sets.append(window_hashes(hashes[start:end], width)[:1])
    return shingle_sets


def _signatures(shingle_sets: list[np.ndarray], multipliers: np.ndarray) -> np.ndarray:
    """Compute MinHash signatures with multiply-shift hashing (Dietzfelbinger et al., 1997)."""
    sizes = np.array([len(s) for s in shingle_sets])
    shingles = splitmix64(np.concatenate(shingle_sets))
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    hash_buffer = np.empty_like(shingles)
    min_hashes = np.empty((len(multipliers), len(starts)), np.uint64)
    for multiplier, row in zip(multipliers, min_hashes):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=hash_buffer), starts, out=row
        )
    signatures = np.zeros((len(shingle_sets), len(multipliers)), np.uint64)
    signatures[sizes > 0] = min_hashes.T >> np.uint64(16)
    return signatures


def sketch(text: Column | str, settings: MinHashSettings) -> Column:
    """Return a struct of ``n_shingles``, the shingle set ``digest``, ``buckets`` and ``signature``.

    There is one LSH bucket per band. The stored signature keeps the low 16 bits of each MinHash
    value, which is enough to distinguish matches from mismatches.
    """
    n_bands = settings.bands()
    rows_per_band = settings.rows_per_band
    rng = np.random.default_rng(settings.seed)
    multipliers = rng.integers(
        2**64, size=n_bands * rows_per_band, dtype=np.uint64
    ) | np.uint64(1)

    def compute_sketches(texts: TextBatch) -> dict:
        shingle_sets = _shingle_sets(texts, settings.shingle_words)
        signatures = _signatures(shingle_sets, multipliers)
        buckets = np.tile(np.arange(n_bands, dtype=np.uint64), (len(shingle_sets), 1))
        for row in range(rows_per_band):
            buckets = splitmix64(buckets) + signatures[:, row::rows_per_band]
        offsets = np.arange(len(shingle_sets) + 1)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "buckets": list_array(buckets.view(np.int64).ravel(), offsets * n_bands),
            "signature": list_array(
                signatures.astype(np.int16).ravel(), offsets * n_bands * rows_per_band
            ),
        }

    schema = "n_shingles bigint, digest binary, buckets array<bigint>, signature array<smallint>"
    return measure_texts(text, compute_sketches, schema)


def shingle_set(text: Column | str, settings: MinHashSettings) -> Column:
    """Return the 64-bit hashes of a text's distinct shingles."""

    def compute_shingles(texts: TextBatch) -> dict:
        shingle_sets = _shingle_sets(texts, settings.shingle_words)
        offsets = sizes_to_offsets([len(shingles) for shingles in shingle_sets])
        return {
            "shingles": list_array(np.concatenate(shingle_sets).view(np.int64), offsets)
        }

    return measure_texts(text, compute_shingles, "shingles array<bigint>")["shingles"]
