"""Vectorised tokenisation and word and n-gram hashing with NumPy inside Spark tasks.

Each task processes its rows in batches of about a megabyte, so memory usage depends on the longest
text rather than the partition size. Texts are never truncated or split across batches.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
WINDOW_BASE = np.uint64(0x9E3779B97F4A7C15)

_WHITESPACE = b" \t\n\x0b\x0c\r"
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))

# Byte-to-class lookup tables for tokenisation. A word is a run of bytes of the same nonzero class.
NON_WHITESPACE_MASK = bytes(byte not in _WHITESPACE for byte in range(256))
WORD_MASK = bytes(byte in _WORD_BYTES for byte in range(256))
WORD_AND_PUNCTUATION_CLASSES = bytes(
    a + b for a, b in zip(NON_WHITESPACE_MASK, WORD_MASK)
)
NON_NEWLINE_MASK = bytes(byte != ord("\n") for byte in range(256))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the given index ranges into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``; empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values`` as ``(uniques, codes)``, in order of first appearance."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default=0
) -> np.ndarray:
    """Return each query key's value, or ``default`` if missing. ``keys`` must be ascending."""
    result = np.full((len(query_keys), *values.shape[1:]), default, values.dtype)
    if len(keys):
        indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
        found = keys[indices] == query_keys
        result[found] = values[indices[found]]
    return result


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` elements, truncating windows at the array's end."""
    windows = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        windows[:-step] *= WINDOW_BASE
        windows[:-step] += hashes[step:]
    return windows


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a text batch; text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    ``codes`` indexes the vocabulary in ``spellings``, so words are equal if and only if their codes
    are. ``starts`` and ``ends`` are byte offsets within the batch.
    """

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def spelling_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across tasks."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.spellings.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(self.spellings))

    def hashes(self) -> np.ndarray:
        """Return the hash of each word occurrence, in order."""
        return self.spelling_hashes()[self.codes]

    def remaining(self) -> np.ndarray:
        """Count the words from each position to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.codes)
        )


class TextBatch:
    """A batch of non-null texts stored in a contiguous UTF-8 buffer."""

    def __init__(self, strings: pa.Array):
        self.strings = strings.cast(pa.large_string())
        _, offsets, data = self.strings.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(strings) + 1, 8 * self.strings.offset
        )
        self.data = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
        self.bounds = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.strings)

    def classes(self, class_table: bytes) -> np.ndarray:
        """Map each byte to its class using a 256-byte lookup table."""
        return np.frombuffer(self.data.translate(class_table), np.uint8)

    def character_positions(self, byte_positions: np.ndarray) -> np.ndarray:
        """Convert byte offsets within the batch to code point offsets."""
        continuations = np.flatnonzero(
            (np.frombuffer(self.data, np.uint8) & 0xC0) == 0x80
        )
        return byte_positions - np.searchsorted(continuations, byte_positions)

    def _runs(self, class_table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of same-class byte runs and the indices of runs that are words."""
        classes = self.classes(class_table)
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return offsets, np.flatnonzero(classes[offsets[:-1]] != 0)

    def word_counts(self, class_table: bytes = NON_WHITESPACE_MASK) -> np.ndarray:
        """Count the words in each text."""
        offsets, word_runs = self._runs(class_table)
        return np.diff(np.searchsorted(offsets[word_runs], self.bounds))

    def words(
        self, class_table: bytes = NON_WHITESPACE_MASK, fold_case: bool = True
    ) -> WordBatch:
        """Split the texts into words. Case folding is ASCII-only."""
        offsets, word_runs = self._runs(class_table)
        data = self.data.lower() if fold_case else self.data
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        encoded = runs.take(word_runs).dictionary_encode()
        starts = offsets[word_runs]
        bounds = np.searchsorted(starts, self.bounds)
        return WordBatch(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            bounds,
            starts,
            offsets[word_runs + 1],
        )


def iter_text_batches(strings: pa.Array) -> Iterator[tuple[slice, TextBatch]]:
    """Split a string array into batches of whole texts, yielding each row slice and batch."""
    sizes = pc.binary_length(strings).to_numpy()
    offsets, start = sizes_to_offsets(sizes + 1), 0
    while start < len(strings):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, stop), TextBatch(strings[start:stop])
        start = stop


def as_text(column: Column | str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def measure_texts(
    text: Column | str, measure_fn: Callable[[TextBatch], Mapping], schema: str
) -> Column:
    """Apply ``measure_fn`` to each text batch, returning a struct column with the DDL ``schema``.

    Only the text column is serialised to Python; the other columns stay in the JVM.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def measure_batch(strings: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for _, texts in iter_text_batches(strings):
            metrics = measure_fn(texts)
            columns = [
                pa.array(metrics[field.name], field.type) for field in arrow_type
            ]
            chunks.append(pa.StructArray.from_arrays(columns, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    return arrow_udf(measure_batch, spark_type)(as_text(text))


def replace_spans(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Replace each span with ``replacement``, merging overlapping spans."""
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
