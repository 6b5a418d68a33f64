"""Tests for detecting, verifying and removing benchmark contamination."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_text, run_sql, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted
from wattsieve.llm import decontamination, queries, queries_sql
from wattsieve.llm.decontamination import (
    BenchmarkIndex,
    DecontaminationSettings,
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from wattsieve.llm.tables import SCHEMAS
from wattsieve.llm.text import TextBatch

QUESTION = " ".join(f"q{n}" for n in range(15))
ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (3, "Red  fox"),
    (None, "unnamed"),
    (4, None),
]
TEXTS = [
    f"é😀 {QUESTION.upper().replace(' ', ', ')}! end",
    " ".join(QUESTION.split()[:12]),
    " ".join(QUESTION.split()[12:]) + " red",
    "fox " + generate_text(1, 37) + " red-fox",
    "red fox " + generate_text(1, 39),
    None,
    "unnamed",
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(spark, ITEMS, SCHEMAS["benchmark"])


def test_query_matches_reference_sql_without_shuffling_corpus(spark, corpus, capsys):
    result_df = queries.benchmark_contamination(spark, corpus)
    assert_same_rows(result_df, run_sql(queries_sql.CONTAMINATION, corpus))
    assert result_df.filter("contaminated").count() > 10
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "index_bytes", [1 << 20, 60], ids=["one index", "several indexes"]
)
def test_matches_ngrams_within_documents_and_flags_five_percent_overlap(
    spark, benchmark, index_bytes
):
    settings = DecontaminationSettings(index_bytes=index_bytes)
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, TEXTS)), benchmark, settings
    )
    assert collect_sorted(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (0, 17, 15, ["10", "9"], True),
        (1, 12, 0, [], False),
        (2, 4, 0, [], False),
        (3, 40, 2, ["3"], True),
        (4, 41, 2, ["3"], False),
        (5, 0, 0, [], False),
        (6, 1, 1, [], True),
    ]


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs = with_conflicting_columns(documents(spark, TEXTS))
    docs = docs.union(docs)
    filtered_df = drop_contaminated(docs, benchmark)
    assert collect_sorted(filtered_df) == collect_sorted(
        docs.filter("doc_id in (1, 2, 4, 5)")
    )
    cleaned_df = cut_contaminated_spans(docs, benchmark)
    assert cleaned_df.columns == docs.columns
    expected = ["é😀 ! end", *TEXTS[1:3], TEXTS[3][:-7], TEXTS[4][7:], None, ""]
    assert collect_sorted(cleaned_df.distinct(), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_empty_benchmark_flags_nothing(spark, benchmark):
    assert drop_contaminated(
        documents(spark, TEXTS), benchmark.limit(0)
    ).count() == len(TEXTS)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination, "_hashes", lambda codes, _: np.zeros(len(codes), np.uint64)
    )
    index = BenchmarkIndex(pa.table({"item": ["x", "y"], "text": ["a b c", "c b"]}), 2)
    matches = index.scan(TextBatch(pa.array(["b a c a", "a c b"])))
    assert matches["item_ids"].to_pylist() == [[], ["y"]]
