"""Tests for the shared tokenisation, block serialisation and join helpers."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    ascii_lower,
    with_conflicting_columns,
)
from tests.support import simulate_large_cluster, make_df, collect_sorted
from wattsieve.llm import blocks, frames, text

TEXTS = st.lists(
    st.text(
        st.sampled_from("aB1_ \t\n\x0b\x00\x85É😀.|") | st.characters(codec="utf-8")
    )
)
PATTERNS = {
    text.NON_WHITESPACE_MASK: r"[^\x20\x09-\x0D]+",
    text.WORD_MASK: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    text.NON_NEWLINE_MASK: r"[^\n]+",
}


@given(TEXTS, st.sampled_from(list(PATTERNS)))
@settings(deadline=None, database=None, derandomize=True)
def test_tokens_and_offsets_match_regex(strings, token_mask):
    batch = text.TextBatch(pa.array(["before", *strings], pa.string())[1:])
    words = batch.words(token_mask)
    tokens = words.spellings.take(words.codes).to_pylist()
    row_ids = text.segment_ids(words.bounds)
    row_offsets = batch.character_positions(batch.bounds)[row_ids]
    starts = batch.character_positions(words.starts) - row_offsets
    assert list(zip(row_ids, starts, tokens)) == [
        (row_id, match.start(), match[0].encode())
        for row_id, string in enumerate(strings)
        for match in re.finditer(PATTERNS[token_mask], ascii_lower(string))
    ]
    assert batch.word_counts(token_mask).tolist() == np.diff(words.bounds).tolist()


def test_batches_are_size_bounded_and_keep_texts_intact():
    strings = ["a" * size for size in (0, 600_000, 400_000, 100_000, 3_000_000, 0, 5)]
    batches = list(text.iter_text_batches(pa.array(strings)))
    assert [(rows.start, rows.stop) for rows, _ in batches] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 7),
    ]
    assert [
        string for _, batch in batches for string in batch.strings.to_pylist()
    ] == strings


def test_overlapping_spans_are_replaced_once():
    assert (
        text.replace_spans("0123456789", [(6, 8), (1, 4), (2, 3), (3, 5)], "*")
        == "0*5*89"
    )


def test_pack_unpack_round_trip():
    arrays = [
        np.array([2**64 - 1, 0], np.uint64),
        np.zeros(0, np.int32),
        np.arange(9.0)[::2],
    ]
    arrays += [np.array([7], np.uint8)]
    for original, restored in zip(
        arrays, blocks.unpack(blocks.pack(arrays)), strict=True
    ):
        np.testing.assert_array_equal(restored, original, strict=True)


def test_measure_texts_handles_invalid_utf8(spark):
    # The bytes are corrupted on purpose.
    df = spark.sql("select cast(x'61ff2062' as string) as text")
    char_count = text.measure_texts(
        "text", lambda batch: {"n": [len(batch.data.decode())]}, "n int"
    )
    assert collect_sorted(frames.with_struct_fields(df, char_count), "n") == [(4,)]


def test_struct_fields_replace_conflicting_columns_and_are_evaluated_once(
    spark, capsys
):
    df = with_conflicting_columns(documents(spark, ["a b", None]))
    word_count = text.measure_texts(
        "text", lambda batch: {"rejected": batch.word_counts()}, "rejected long"
    )
    result_df = frames.with_struct_fields(df, word_count).filter("rejected > 1")
    assert result_df.columns == [name for name in df.columns if name != "Rejected"] + [
        "rejected"
    ]
    assert collect_sorted(result_df)[0][5:] == ("own",) * (
        len(CONFLICTING_COLUMNS) - 1
    ) + (2,)
    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_skewed_key_is_spread_across_partitions_without_changing_join_result(spark):
    df = make_df(
        spark, [(n, 0 if n % 3 else n) for n in range(3000)], "id int, key int"
    )
    with simulate_large_cluster(spark):
        joined_df = frames.with_key_totals(df, "key", "id", first=F.min("id"))
        expected_df = df.join(df.groupBy("key").agg(F.count("*"), F.min("id")), "key")
        assert collect_sorted(joined_df) == collect_sorted(expected_df)
        partition_sizes = [
            count
            for _, count in collect_sorted(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert max(partition_sizes) < 1500
