"""Count the bigrams of a corpus within each task and partition them into shards."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wattsieve.llm.text import (
    WINDOW_BASE,
    splitmix64,
    iter_text_batches,
    sorted_distinct,
)

# Key of the end-of-text token, which is also the context of a text's first token.
BOUNDARY = np.uint64(0)
CHUNK_TOKENS = 1_500_000


@dataclass(frozen=True)
class ShardGrid:
    """A ``side * side`` grid of shards that partitions bigrams by context (row) and word (column).

    This spreads the bigrams of a very frequent word over a whole row or column, while the totals
    of a word need to be exchanged with only ``side`` shards.
    """

    side: int

    def _ranges(self, keys: np.ndarray, count: int) -> np.ndarray:
        return ((keys >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(
            np.int32
        )

    def word_shards(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard of each word. Range partitioning preserves key order."""
        return self._ranges(keys, self.side**2)

    def pair_shards(self, bigrams: BigramCounts) -> np.ndarray:
        """Return the shard of each bigram."""
        rows, columns = (
            self._ranges(keys, self.side) for keys in (bigrams.contexts, bigrams.words)
        )
        return rows[bigrams.context_of] * self.side + columns[bigrams.word_of]


def _compact_vocabulary(
    keys: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    used_indices, indices = np.unique(indices, return_inverse=True)
    return keys[used_indices], indices.astype(np.int32)


def _merge_vocabularies(keys: Sequence[np.ndarray], indices: Sequence[np.ndarray]):
    """Return one merged, sorted vocabulary and the concatenated indices remapped to it."""
    merged = sorted_distinct(np.concatenate(keys))
    remapped = [
        np.searchsorted(merged, vocab).astype(np.int32)[idx]
        for vocab, idx in zip(keys, indices)
    ]
    return merged, np.concatenate(remapped)


class BigramCounts(NamedTuple):
    """Distinct bigrams and their counts, encoded as indices into two sorted arrays of word keys."""

    contexts: np.ndarray
    context_of: np.ndarray
    words: np.ndarray
    word_of: np.ndarray
    counts: np.ndarray

    def keys(self) -> np.ndarray:
        """Return a 64-bit hash of each bigram."""
        context_hashes = splitmix64(self.contexts + WINDOW_BASE)[self.context_of]
        return splitmix64(context_hashes + self.words[self.word_of])

    def take(self, indices: np.ndarray) -> BigramCounts:
        """Return the selected bigrams, dropping unused words from the vocabularies."""
        contexts = _compact_vocabulary(self.contexts, self.context_of[indices])
        return BigramCounts(
            *contexts,
            *_compact_vocabulary(self.words, self.word_of[indices]),
            self.counts[indices],
        )


def _aggregate_bigrams(
    contexts, context_indices, words, word_indices, counts=None
) -> tuple[BigramCounts, np.ndarray]:
    codes, inverse = np.unique(
        context_indices.astype(np.int64) << 32 | word_indices, return_inverse=True
    )
    totals = np.bincount(inverse, counts).astype(np.int64)
    context_codes = (codes >> 32).astype(np.int32)
    word_codes = codes.astype(np.int32)
    return BigramCounts(contexts, context_codes, words, word_codes, totals), inverse


def merge_counts(parts: Sequence[BigramCounts]) -> BigramCounts:
    """Merge partial counts, summing them per bigram."""
    contexts, context_indices, words, word_indices, counts = zip(*parts)
    merged = *_merge_vocabularies(contexts, context_indices), *_merge_vocabularies(
        words, word_indices
    )
    return _aggregate_bigrams(*merged, np.concatenate(counts))[0]


class TokenChunk(NamedTuple):
    """The tokens of a batch of whole texts, encoded as indices into a sorted array of word keys."""

    words: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    def pairs(self) -> tuple[BigramCounts, np.ndarray]:
        """Return the bigram counts and the index of the bigram ending at each token."""
        return _aggregate_bigrams(
            self.words, np.roll(self.tokens, 1), self.words, self.tokens
        )


def tokenise_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, TokenChunk]]:
    """Tokenise rows of ``(id, text)`` into chunks of bounded size; yield each with its ids."""
    buffer, num_tokens = [], 0

    def flush_buffer() -> tuple[pa.Array, TokenChunk]:
        ids, keys, tokens, lengths = zip(*buffer)
        buffer.clear()
        return pa.concat_arrays(ids), TokenChunk(
            *_merge_vocabularies(keys, tokens), np.concatenate(lengths)
        )

    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"]):
            words = texts.words()
            keys = np.append(words.spelling_hashes(), BOUNDARY)
            tokens = np.insert(words.codes, words.bounds[1:], len(keys) - 1)
            buffer.append((batch["id"][rows], keys, tokens, np.diff(words.bounds) + 1))
            num_tokens += len(tokens)
            if num_tokens >= CHUNK_TOKENS:
                yield flush_buffer()
                num_tokens = 0
    if buffer:
        yield flush_buffer()
