"""Detect and remove benchmark contamination in training documents.

Benchmark word n-grams (windows) are broadcast as a hash set, so the corpus is scanned without a
shuffle. Every hash match is verified word by word, so collisions can't cause false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    size,
    struct,
    transform,
)

from wattsieve.functions.frames import alias_columns
from wattsieve.functions.ranking import with_running_totals
from wattsieve.llm import text as kernel
from wattsieve.llm.frames import (
    broadcast_model,
    store,
    unused_column_name,
    with_computed,
    with_struct_fields,
)
from wattsieve.llm.text import WORD_MASK, TextBatch, WordBatch, as_text
from wattsieve.sources.scratch import release

SPAN_FIELDS = ("start", "end", "first_word", "last_word")
FINDINGS_SCHEMA = """n_words bigint, item_ids array<string>,
    spans array<struct<start: bigint, end: bigint, first_word: bigint, last_word: bigint>>"""


@dataclass(frozen=True)
class DecontaminationSettings:
    """Window size, contamination threshold (percent of words matched) and broadcast size limit.

    An index covers at most ``index_bytes`` of benchmark text, plus one item. A larger benchmark is
    split into chunks, and the corpus is scanned once per chunk.
    """

    window_words: int = 13
    contaminated_percent: int = 5
    index_bytes: int = 16 << 20


class _WindowIndex(NamedTuple):
    """Distinct windows of one width, sorted by hash, with the benchmark items containing each."""

    width: int
    slots: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray


def _hashes(codes: np.ndarray, width: int) -> np.ndarray:
    return kernel.window_hashes(kernel.splitmix64(codes.astype(np.uint64)), width)


def _slots(hashes: np.ndarray, count: int) -> np.ndarray:
    return (hashes >> np.uint64(65 - count.bit_length())).view(np.int64)


def _windows_equal(
    first, first_starts, second, second_starts, width: int
) -> np.ndarray:
    is_equal = np.ones(len(first_starts), bool)
    for offset in range(width):
        is_equal &= first[first_starts + offset] == second[second_starts + offset]
    return is_equal


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(kernel.sorted_distinct(first << 32 | second), 1 << 32)


class BenchmarkIndex:
    """Window index over benchmark items. Word codes start at 1; 0 means out of vocabulary."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TextBatch(items["text"].combine_chunks()).words(WORD_MASK)
        self.item_ids = items["item"].combine_chunks()
        self.numbers = {
            word: code + 1 for code, word in enumerate(words.spellings.to_pylist())
        }
        self.codes = words.codes + 1
        item_idx = kernel.segment_ids(words.bounds).astype(np.int32)
        widths = np.minimum(np.diff(words.bounds), window_words)[item_idx]
        is_valid_start = words.remaining() >= widths
        self.tables = [
            self._windows(
                width, np.flatnonzero(is_valid_start & (widths == width)), item_idx
            )
            for width in kernel.sorted_distinct(widths).tolist()
        ]

    def _windows(
        self, width: int, starts: np.ndarray, item_idx: np.ndarray
    ) -> _WindowIndex:
        hashes = _hashes(self.codes, width)
        starts = starts[np.argsort(hashes[starts])].astype(np.int32)
        is_duplicate = _windows_equal(
            self.codes, starts[1:], self.codes, starts[:-1], width
        )
        offsets = np.flatnonzero(np.concatenate([[True], ~is_duplicate, [True]]))
        unique_starts = starts[offsets[:-1]]
        slots = np.zeros(max(1 << 20, 8 << len(unique_starts).bit_length()), bool)
        slots[_slots(hashes[unique_starts], len(slots))] = True
        return _WindowIndex(
            width,
            slots,
            hashes[unique_starts],
            unique_starts,
            offsets,
            item_idx[starts],
        )

    def _occurrences(self, table: _WindowIndex, codes: np.ndarray, words: WordBatch):
        """Return the start word, text index and window index of every verified match."""
        hashes = _hashes(codes, table.width)
        starts = np.flatnonzero(table.slots[_slots(hashes, len(table.slots))])
        text_idx = np.searchsorted(words.bounds, starts, "right") - 1
        lo, hi = (
            np.searchsorted(table.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        counts = (hi - lo) * (starts + table.width <= words.bounds[text_idx + 1])
        starts, text_idx = starts.repeat(counts), text_idx.repeat(counts)
        window_idx = kernel.concat_ranges(lo, counts)
        is_match = _windows_equal(
            codes, starts, self.codes, table.starts[window_idx], table.width
        )
        return starts[is_match], text_idx[is_match], window_idx[is_match]

    def scan(self, texts: TextBatch) -> dict:
        """Scan a batch of training texts and return the ``FINDINGS_SCHEMA`` columns."""
        words = texts.words(WORD_MASK)
        vocab_codes = map(
            self.numbers.get, words.spellings.to_numpy(zero_copy_only=False), repeat(0)
        )
        codes = np.fromiter(vocab_codes, np.int32, len(words.spellings))[words.codes]
        is_hit = np.zeros(len(codes), bool)
        matches = [np.zeros((2, 0), np.int64)]
        for table in self.tables:
            starts, text_idx, window_idx = self._occurrences(table, codes, words)
            for offset in range(table.width):
                is_hit[starts + offset] = True
            text_idx, window_idx = _distinct_pairs(text_idx, window_idx)
            item_starts = table.item_bounds[window_idx]
            counts = table.item_bounds[window_idx + 1] - item_starts
            matches.append(
                [
                    text_idx.repeat(counts),
                    table.items[kernel.concat_ranges(item_starts, counts)],
                ]
            )
        text_idx, item_idx = _distinct_pairs(*np.concatenate(matches, axis=1))
        item_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return {
            "n_words": np.diff(words.bounds),
            "item_ids": kernel.list_array(self.item_ids.take(item_idx), item_offsets),
            "spans": _hit_spans(texts, words, np.flatnonzero(is_hit)),
        }


def _hit_spans(texts: TextBatch, words: WordBatch, hits: np.ndarray) -> pa.ListArray:
    text_idx = np.searchsorted(words.bounds, hits, "right") - 1
    is_start = np.diff(hits + text_idx, prepend=-2) > 1
    first_word = hits[is_start]
    last_word = hits[np.roll(is_start, -1)]
    text_idx = text_idx[is_start]
    byte_offsets = np.stack(
        [texts.bounds[text_idx], words.starts[first_word], words.ends[last_word]]
    )
    text_start, start, end = texts.character_positions(byte_offsets)
    word_offsets = words.bounds[text_idx]
    fields = [
        start - text_start,
        end - text_start,
        first_word - word_offsets,
        last_word - word_offsets,
    ]
    spans = pa.StructArray.from_arrays(fields, SPAN_FIELDS)
    return kernel.list_array(
        spans, np.searchsorted(text_idx, np.arange(len(texts) + 1))
    )


def _split_benchmark(items_df: DataFrame, index_bytes: int) -> Iterator[DataFrame]:
    """Split the benchmark items into chunks small enough to collect to the driver."""
    item_bytes = octet_length("text") + coalesce(octet_length("item"), lit(0)) + 1
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= index_bytes:
        yield items_df
        return
    cumulative_df = store(
        with_running_totals(items_df, ["item", "text"], {"bytes": item_bytes})
    )
    for offset in range(0, total_bytes, index_bytes):
        yield cumulative_df.filter(
            col("bytes").between(offset + 1, offset + index_bytes)
        )


def _scan(index: Broadcast, text: str) -> Column:
    return kernel.measure_texts(
        text, lambda texts: index.value.scan(texts), FINDINGS_SCHEMA
    )


def _contamination_result(scans: Column, settings: DecontaminationSettings) -> Column:
    spans = array_sort(flatten(scans["spans"]))
    hit_words = flatten(
        transform(spans, lambda s: sequence(s["first_word"], s["last_word"]))
    )
    n_words = scans[0]["n_words"]
    n_hit = size(array_distinct(hit_words)).cast("long")
    fields = alias_columns(
        n_words=n_words,
        n_hit=n_hit,
        item_ids=array_sort(array_distinct(array_compact(flatten(scans["item_ids"])))),
        spans=transform(spans, lambda span: span.dropFields("first_word", "last_word")),
        contaminated=(n_hit > 0)
        & (100 * n_hit >= settings.contaminated_percent * n_words),
    )
    return struct(*fields)


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings, text: str
) -> tuple[DataFrame, str]:
    """Add a temporary column of per-chunk scan results; return the DataFrame and column name."""
    items_df = benchmark.select(
        alias_columns(item=col("item_id").cast("string"), text=as_text("text"))
    )
    scans_col = unused_column_name(docs, "scans")
    index = None
    materialized_dfs = []
    for chunk_df in _split_benchmark(items_df.distinct(), settings.index_bytes):
        if index is not None:
            # Materialize the results so far so that executors hold only one index at a time.
            docs = store(docs)
            index.destroy()
            release(*materialized_dfs)
            materialized_dfs = [docs]
        chunk_index = BenchmarkIndex(chunk_df.toArrow(), settings.window_words)
        index = broadcast_model(docs.sparkSession, chunk_index)
        findings = array(_scan(index, text))
        docs = with_computed(
            docs,
            scans_col,
            concat(scans_col, findings) if materialized_dfs else findings,
        )
    return docs, scans_col


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to every row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of letters, digits and
    non-ASCII characters, with A to Z lowercased. An item shorter than the window size is a single
    window; a null item or one with no words has none. A word is a hit if any matching window covers
    it. ``item_ids`` holds the distinct ids of the matched items, sorted as strings; an item with a
    null id still matches but isn't listed. ``spans`` holds runs of hit words as code point offsets,
    end exclusive.

    A null text has no words and is not contaminated. Columns with the same names are replaced.
    """
    scanned_df, scans_col = _scan_documents(docs, benchmark, settings, text)
    return with_struct_fields(
        scanned_df, _contamination_result(col(scans_col), settings)
    ).drop(scans_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving all columns unchanged."""
    scanned_df, scans_col = _scan_documents(docs, benchmark, settings, text)
    return scanned_df.filter(
        ~_contamination_result(col(scans_col), settings)["contaminated"]
    ).drop(scans_col)


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    text: str = "text",
) -> DataFrame:
    """Remove the matched spans from each text, keeping every row. Null texts stay null."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        row_ranges = (
            [(span["start"], span["end"]) for span in row] for row in spans.to_pylist()
        )
        cleaned = [
            t and kernel.replace_spans(t, ranges, "")
            for t, ranges in zip(texts.to_pylist(), row_ranges)
        ]
        return pa.array(cleaned, pa.string())

    scanned_df, scans_col = _scan_documents(docs, benchmark, settings, text)
    cleaned_text = arrow_udf(remove_spans, "string")(
        make_valid_utf8(text), flatten(col(scans_col)["spans"])
    )
    return scanned_df.withColumn(text, cleaned_text).drop(scans_col)
