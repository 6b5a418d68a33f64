"""Tests for chat layouts, templating and loss masking. All chat turns are synthetic."""

import hashlib
import json
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, collect_sorted
from wattsieve.llm.chat_layouts import (
    LAYOUTS,
    TURNS_TYPE,
    Layout,
    FixedRoleTurn,
    with_canonical_turns,
    collect_turns,
)
from wattsieve.llm.chat_template import (
    ChatTemplate,
    conversation_digests,
    format_chats,
    extract_trained_text,
)
from wattsieve.llm.tables import SCHEMAS

ASKED = ("user", "Q")
ANSWERED = ("assistant", "A")
MESSAGES = [
    {"role": "user", "content": "Q"},
    {"content": "A", "role": "assistant", "rating": 5},
]


def convert_records(spark, records, layouts=LAYOUTS):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = with_conflicting_columns(
        make_df(spark, list(enumerate(texts)), "n int, record string")
    )
    return with_canonical_turns(df, layouts).orderBy("n").collect()


def test_detects_layout_from_schema_fingerprint(spark):
    content_parts = [{"type": "text", "text": "Q"}, {"type": "image"}, {"text": "!"}]
    from_value_turns = [
        {"from": "human", "value": "Q"},
        {"from": "gpt", "value": "A"},
        {"from": "tool"},
    ]
    cases = [
        ({"messages": MESSAGES}, "messages", [ASKED, ANSWERED]),
        (
            {"meta": {"prompt": [1]}, "messages": MESSAGES},
            "messages",
            [ASKED, ANSWERED],
        ),
        (
            {"system": "S", "prompt": "Q", "messages": MESSAGES},
            "messages",
            [("system", "S"), ASKED, ANSWERED],
        ),
        ({"messages": [{"role": None, "content": None}]}, "messages", [("", "")]),
        (
            {"messages": [{"role": "user", "content": content_parts}]},
            "content_parts",
            [("user", "Q!")],
        ),
        (
            {"conversations": from_value_turns},
            "from_value",
            [ASKED, ANSWERED, ("tool", "")],
        ),
        (
            {"prompt": "Q", "completion": 42},
            "prompt_completion",
            [ASKED, ("assistant", "42")],
        ),
        (
            {"prompt": "Q", "response": "A", "system": None},
            "prompt_response",
            [ASKED, ANSWERED],
        ),
        (
            {"instruction": "Q", "input": "", "output": "A"},
            "instruction",
            [ASKED, ANSWERED],
        ),
        (
            {"instruction": "Q", "input": "x", "output": "A"},
            "instruction",
            [("user", "Q\n\nx"), ANSWERED],
        ),
        ({"question": "Q", "answer": "A"}, "question_answer", [ASKED, ANSWERED]),
    ]
    unrecognized_records = [{"prompt": "Q"}, {"messages": []}, {}, "[1]", "{", "", None]
    cases += [(record, None, None) for record in unrecognized_records]
    actual = convert_records(spark, [case[0] for case in cases])
    assert [(row.layout, row.turns) for row in actual] == [case[1:] for case in cases]
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint
    assert actual[1].field_paths == [
        "messages[].content",
        "messages[].rating",
        "messages[].role",
        "meta.prompt[]",
    ]


def test_supports_custom_layouts_and_rejects_ambiguous_ones(spark):
    nested_layout = Layout(
        "nested",
        (
            FixedRoleTurn("user", ("ask.text",)),
            FixedRoleTurn("assistant", ("best.reply.text",)),
        ),
    )
    record = {"ask": {"text": "Q"}, "best": {"reply": {"text": "A"}}}
    assert convert_records(spark, [record], [*LAYOUTS, nested_layout])[0].turns == [
        ASKED,
        ANSWERED,
    ]
    with pytest.raises(ValueError, match="both fit"):
        convert_records(
            spark, [record], [nested_layout, Layout("twin", nested_layout.parts)]
        )


def test_loss_mask_covers_escaped_assistant_text(spark):
    chats = [
        (1, [("user", "😀</turn>"), ("assistant", "\\###"), ("assistant", None)]),
        (2, []),
        (3, None),
    ]
    formatted_df = format_chats(make_df(spark, chats, f"n int, turns {TURNS_TYPE}"))
    lines = ["### user: 😀<\\/turn>", "### assistant: \\\\#\\##", "### assistant: "]
    expected_text = "".join(f"{line}</turn>\n" for line in lines)
    assert collect_sorted(formatted_df, "n", "formatted", "loss_spans") == [
        (1, expected_text, [(42, 48), (71, 71)]),
        (2, "", []),
        (3, None, None),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "|\n", "<|z|>", ("user",))]
)
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = np.random.default_rng(0)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *[marker[:-1] for marker in markers],
        *"\\\n\r#<|$😀 :",
        "\\E",
        "$1",
        "assistant",
    ]

    def make_adversarial_text():
        return "".join(rng.choice(fragments, rng.integers(8)))

    def make_turn():
        return (
            str(rng.choice(["user", "assistant", make_adversarial_text()])),
            make_adversarial_text(),
        )

    chats = [[make_turn() for _ in range(rng.integers(6))] for _ in range(400)]
    chats.append([("assistant", "".join(fragments) * 20_000)])
    formatted_df = format_chats(
        make_df(spark, list(enumerate(chats)), f"n int, turns {TURNS_TYPE}"), template
    )
    text_col = col("formatted")
    actual = collect_sorted(
        formatted_df.select(
            "n",
            text_col,
            template.read(text_col),
            extract_trained_text(text_col, col("loss_spans")),
        )
    )
    for turns, (_, formatted, parsed_turns, trained_text) in zip(
        chats, actual, strict=True
    ):
        assert parsed_turns == turns and formatted.count(template.closing) == len(turns)
        assert trained_text == "".join(
            text for role, text in turns if role in template.trained_roles
        )


@pytest.mark.parametrize(
    "markers", [{"closing": "\n\n"}, {"separator": ":"}, {"opening": "\\x"}]
)
def test_rejects_ambiguous_template_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


def test_formats_long_conversation_in_segments_without_python_udfs(spark, capsys):
    rows = [(7, n, "assistant" if n % 2 else "user", f"t{n}") for n in range(-5, 30)]
    rows += [
        (7, 30, None, None),
        (7, 30, "user", "a"),
        (7, 30, "user", "a"),
        (7, None, "assistant", "z"),
    ]
    segments = collect_turns(
        with_conflicting_columns(make_df(spark, rows[::-1], SCHEMAS["conversations"])),
        4,
    )
    assert max(len(row.turns) for row in segments.collect()) < 8
    digests = conversation_digests(format_chats(segments))
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in rows)
    trained_text = "".join(text for *_, role, text in rows if role == "assistant")
    hashes = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, trained_text)
    ]
    assert collect_sorted(digests) == [
        (7, 39, hashes[0], len(trained_text), hashes[1], len(transcript) + 12 * 39)
    ]
    digests.explain()
    assert not re.search("Python|Pandas", capsys.readouterr().out)


def test_digests_of_unskewed_conversations_require_one_shuffle(spark, capsys):
    df = make_df(
        spark, [(n % 3, n, "user", "Q") for n in range(30)], SCHEMAS["conversations"]
    )
    conversation_digests(format_chats(collect_turns(df, 4))).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("hot", [7, None])
def test_splits_hot_key_conversation_with_tied_or_duplicate_rows(spark, hot):
    rows = [(hot, 0, "user", "same")] * 30 + [
        (hot, None, "user", f"t{n:02}") for n in range(30)
    ]
    rows = make_df(spark, [(1, 0, "user", "Q"), *rows[::-1]], SCHEMAS["conversations"])
    expected = collect_sorted(collect_turns(rows, 4))
    spark.conf.set("spark.wattsieve.maxGroupRows", "10")
    try:
        segments = collect_turns(rows, 4)
    finally:
        spark.conf.unset("spark.wattsieve.maxGroupRows")
    assert collect_sorted(segments) == expected
    texts = ["same"] * 30 + [f"t{n:02}" for n in range(30)]
    hot_key_segments = segments.where(col("conv_id").eqNullSafe(hot)).select(
        "segment", "turns.text"
    )
    assert collect_sorted(hot_key_segments) == [
        (n, texts[4 * n : 4 * n + 4]) for n in range(15)
    ]
