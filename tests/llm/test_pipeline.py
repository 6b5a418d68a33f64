"""Tests for the pipeline stages on synthetic cases, and for every job on empty and null input."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

import corpus_pipeline
from tests.llm.corpus import generate_text, with_conflicting_columns, write_corpus
from tests.support import make_df, collect_sorted
from wattsieve.llm.stage_tables import read_stage_metadata
from wattsieve.llm.tables import SCHEMAS


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    texts = {
        n: generate_text(n, 60 + 3 * n, "bb" if n % 2 else "aa") for n in range(60)
    }
    texts |= {
        60: generate_text(60, 200_000),
        61: f"{generate_text(61, 600)} {generate_text(99, 20)}",
    }
    # The password is made up for the test.
    texts[62] = f'{generate_text(62)} password = "Zq7!madeUp#41"'
    dropped_by_stage = {
        "language_id": {70: None, 71: "", 72: "12 34", 73: generate_text(0, 100, "cc")},
        "near_duplicates": {74: texts[10], 75: texts[11] + " ung"},
        "decontamination": {76: f"{generate_text(76)} {generate_text(99, 20).upper()}"},
        "secret_scan": {},
    }
    rows = [
        (n, t, "bb" if n % 2 else "aa", f"s{n % 3}", len(t))
        for n, t in texts.items()
        if n < 60
    ]
    rows += [(n, texts[n], None, None, -1) for n in (60, 61, 62)] + rows[:1]
    rows += [row for cases in dropped_by_stage.values() for row in cases.items()]
    docs = with_conflicting_columns(make_df(spark, rows, SCHEMAS["documents"]))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = make_df(spark, [(1, generate_text(99, 20))], SCHEMAS["benchmark"])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    mixed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    expected = collect_sorted(docs)
    for name, cases in dropped_by_stage.items():
        expected = [row for row in expected if row[0] not in cases]
        if name == "near_duplicates":
            del expected[0]
        if name == "secret_scan":
            redacted = f'{generate_text(62)} password = "[REDACTED]"'
            expected[-1] = (62, redacted, None, None, len(redacted), *expected[-1][5:])
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert (
            stage_df.dtypes == docs.dtypes and collect_sorted(stage_df) == expected
        ), name
    assert set(collect_sorted(mixed_df.drop("epoch", "mix_position"))) <= set(expected)
    assert mixed_df.agg(F.max("epoch"), F.max("mix_position")).first() == (
        3,
        mixed_df.count(),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_null_rows(spark, tmp_path, name, stage):
    docs = make_df(spark, [(None,), (None,), (1,)], SCHEMAS["documents"])
    result_df = stage(
        spark, docs, write_corpus(tmp_path, benchmark=[(None, None), (1, "word")])
    )
    assert collect_sorted(result_df) == (
        [] if name in ("language_id", "source_mix") else collect_sorted(docs)
    )


def test_resume_reruns_only_incomplete_and_stale_stages(spark, tmp_path, monkeypatch):
    calls, failing = [], {3}

    def make_filter_stage(divisor):
        def stage(spark, docs, sf_dir):
            calls.append(divisor)
            condition = (
                raise_error("stopped").isNull()
                if divisor in failing
                else docs["doc_id"] % divisor > 0
            )
            return docs.filter(condition)

        return f"by_{divisor}", stage

    def resume_pipeline():
        calls.clear()
        return [
            n
            for (n,) in collect_sorted(
                corpus_pipeline.run(spark, data_dir, out_dir, resume=True), "doc_id"
            )
        ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(divisor) for divisor in (2, 3, 5)]
    )
    data_dir = write_corpus(tmp_path, documents=list(zip(range(10))))
    out_dir = str(tmp_path / "out")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, out_dir)
    failing.clear()
    assert resume_pipeline() == [1, 7] and calls == [3, 5]
    assert resume_pipeline() == [1, 7] and calls == []
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run(spark, data_dir, out_dir)

    write_corpus(tmp_path, documents=list(zip(range(12))))
    assert resume_pipeline() == [1, 7, 11] and calls == [2, 3, 5]
    assert [
        read_stage_metadata(spark, f"{out_dir}/{name}")["rows"]
        for name in ("by_2", "by_2-2")
    ] == [5, 6]
