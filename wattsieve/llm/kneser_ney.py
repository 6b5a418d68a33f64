"""Character n-gram extraction and interpolated Kneser-Ney models (Chen and Goodman, 1998)."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wattsieve.llm.text import (
    WINDOW_BASE,
    TextBatch,
    sizes_to_offsets,
    factorize,
    look_up,
    segment_ids,
    segment_sums,
    splitmix64,
    window_hashes,
)

SPACE = ord(" ")


class Ngrams(NamedTuple):
    """The n-gram ending at each symbol of a text batch, as a row index into ``distinct``."""

    distinct: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray


def _symbol(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


def character_ngrams(texts: TextBatch, order: int) -> Ngrams:
    """Normalize texts to lowercase letters with one space after each word, and extract n-grams.

    Digits, punctuation and whitespace carry little language signal, so they are treated as spaces.
    """
    code_points = np.frombuffer(texts.data.decode().encode("utf-32-le"), np.uint32)
    offsets = texts.character_positions(texts.bounds)
    alphabet, char_idx = factorize(code_points)
    characters = [chr(code_point) for code_point in alphabet.tolist()]
    has_letter = (
        segment_sums(
            np.array([c.isalpha() for c in characters], bool)[char_idx], offsets
        )
        > 0
    )
    symbols = np.array([_symbol(c) for c in characters], np.uint32)[char_idx]

    symbols = np.insert(symbols, offsets[1:], SPACE)
    is_space = symbols == SPACE
    keep_mask = ~(is_space & np.roll(is_space, 1))
    offsets = sizes_to_offsets(
        segment_sums(keep_mask, offsets + np.arange(len(offsets)))
    )
    padded = np.insert(
        symbols[keep_mask], np.repeat(offsets[:-1], order - 1), SPACE
    ).astype(np.uint64)
    starts = np.arange(offsets[-1]) + (order - 1) * segment_ids(offsets)

    hashes, codes = factorize(window_hashes(padded, order)[starts])
    unique_starts = np.empty(len(hashes), np.int64)
    unique_starts[codes] = starts
    return Ngrams(
        padded[unique_starts[:, None] + np.arange(order)], codes, offsets, has_letter
    )


def _hashes(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes = splitmix64(hashes + WINDOW_BASE) + symbols
    return hashes


class NgramLevel(NamedTuple):
    """Sorted n-gram and context hashes for one order, with probabilities and backoff weights."""

    ngrams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    left_over: np.ndarray


def fit_levels(ngrams: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    """Fit a model from the distinct highest-order n-grams and return its levels, lowest first.

    Lower orders use continuation counts (the number of distinct contexts), not raw frequencies.
    """
    levels = []
    while ngrams.shape[1]:
        n1 = np.count_nonzero(counts == 1)
        n2 = np.count_nonzero(counts == 2)
        discount = (n1 + 1) / (n1 + 2 * n2 + 2)
        hashes = _hashes(ngrams)
        contexts, context_idx = np.unique(_hashes(ngrams[:, :-1]), return_inverse=True)
        context_totals = np.bincount(context_idx, counts)
        sort_idx = np.argsort(hashes)
        discounted_probs = (counts - discount) / context_totals[context_idx]
        backoff_weights = discount * np.bincount(context_idx) / context_totals
        levels.insert(
            0,
            NgramLevel(
                hashes[sort_idx], discounted_probs[sort_idx], contexts, backoff_weights
            ),
        )
        _, first_idx, counts = np.unique(
            _hashes(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_idx, 1:]
    return levels


def probabilities(
    models: Sequence[Sequence[NgramLevel]], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of each n-gram's last symbol given its context."""
    order = ngrams.shape[1]

    def factorize_hashes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_hashes(symbols), return_inverse=True)

    suffixes = (ngrams[:, start:] for start in reversed(range(order)))
    lookup_keys = [
        (factorize_hashes(suffix), factorize_hashes(suffix[:, :-1]))
        for suffix in suffixes
    ]
    for levels in models:
        probs = np.full(len(ngrams), 1 / (sys.maxunicode + 1))
        for level, ((hashes, ngram_idx), (contexts, context_idx)) in zip(
            levels, lookup_keys
        ):
            probs *= look_up(level.contexts, level.left_over, contexts, 1.0)[
                context_idx
            ]
            probs += look_up(level.ngrams, level.discounted, hashes)[ngram_idx]
        yield probs
