"""Render turns as training text with a loss mask, and parse them back, using built-in functions.

Text that contains the template's markers must not be able to inject a turn. Such markers are
escaped by inserting a backslash, and existing backslashes are doubled, so escaping is reversible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from wattsieve.functions.frames import alias_columns
from wattsieve.llm.frames import unused_column_name, with_computed, with_struct_fields

SPANS_TYPE = "array<struct<start: int, end: int>>"


def _quote_regex(marker: str) -> str:
    return rf"\Q{marker}\E"


def _escape_markers(text: Column, *markers: str) -> Column:
    stripped_markers = (
        marker.strip() if len(marker.strip()) > 1 else marker for marker in markers
    )
    pattern = "|".join(map(_quote_regex, stripped_markers))
    return regexp_replace(coalesce(text, lit("")), rf"(?s)\\|(?={pattern}).", r"$0\\")


def unescape_markers(text: Column) -> Column:
    """Restore the original value of an escaped role or text."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as opening, role, separator, text and closing."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for marker in (self.opening, self.separator, self.closing):
            if len(marker) < 2 or "\\" in marker:
                raise ValueError(
                    "a marker needs two characters or more, and no backslash"
                )
        for marker in (self.separator, self.closing):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it begins, so a text could run into it"
                )

    def written_parts(self, turn: Column) -> Column:
        """Return a struct of a turn's header (``head``), escaped ``text`` and ``trained`` flag."""
        role = _escape_markers(turn["role"], self.opening, self.separator, self.closing)
        parts = alias_columns(
            head=concat(lit(self.opening), role, lit(self.separator)),
            text=_escape_markers(turn["text"], self.opening, self.closing),
            trained=turn["role"].isin(*self.trained_roles),
        )
        return struct(*parts)

    def read(self, formatted: Column) -> Column:
        """Parse formatted text back into turns."""

        def to_turn(fields: Column) -> Column:
            return struct(
                *alias_columns(
                    role=unescape_markers(fields[0]), text=unescape_markers(fields[1])
                )
            )

        def split_role_and_text(rendered_turn: Column) -> Column:
            body = substr(rendered_turn, lit(len(self.opening) + 1))
            return split(body, _quote_regex(self.separator), 2)

        rendered_turns = array_remove(split(formatted, _quote_regex(self.closing)), "")
        return transform(transform(rendered_turns, split_role_and_text), to_turn)


def _loss_spans(parts: Column, closing: str) -> Column:
    def accumulate_spans(acc: Column, part: Column) -> Column:
        start = acc["length"] + length(part["head"])
        end = start + length(part["text"])
        extended_spans = array_append(
            acc["spans"], struct(*alias_columns(start=start, end=end))
        )
        spans = when(part["trained"], extended_spans).otherwise(acc["spans"])
        return struct(*alias_columns(length=end + len(closing), spans=spans))

    initial = struct(*alias_columns(length=lit(0), spans=array().cast(SPANS_TYPE)))
    return aggregate(parts, initial, accumulate_spans)["spans"]


def format_chats(
    chats_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_col: str = "turns",
) -> DataFrame:
    """Add the ``formatted`` text of each row's turns, and the ``loss_spans`` to train on.

    Each span covers the text of one trained turn, in code points with an exclusive end.
    Concatenating a conversation's formatted segments gives the formatted conversation. An empty
    turns array gives an empty string, and a null array gives null. Existing columns with the same
    names are overwritten.
    """
    parts_col = unused_column_name(chats_df, "parts")
    df = with_computed(
        chats_df, parts_col, transform(turns_col, template.written_parts)
    )
    rendered_turns = transform(
        parts_col, lambda p: concat(p["head"], p["text"], lit(template.closing))
    )
    spans = _loss_spans(col(parts_col), template.closing)
    result = struct(
        *alias_columns(formatted=array_join(rendered_turns, ""), loss_spans=spans)
    )
    return with_struct_fields(df, result).drop(parts_col)


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by the loss spans."""

    def extract_span(span: Column) -> Column:
        return substr(formatted, span["start"] + 1, span["end"] - span["start"])

    return unescape_markers(array_join(transform(loss_spans, extract_span), ""))


def conversation_digests(
    segments_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted segments and compute per-conversation checksums for comparing exports.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text and newline per
    turn), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``. Partial SHA-256 digests can't be
    merged, so unlike formatting, this audit needs each conversation to fit in one row.
    """
    sorted_segments = sort_array(
        collect_list(struct("segment", "formatted", "loss_spans"))
    )
    conversations_df = segments_df.groupBy("conv_id").agg(
        sorted_segments.alias("pieces")
    )
    formatted = array_join("pieces.formatted", "")
    trained_texts = transform(
        "pieces", lambda s: extract_trained_text(s["formatted"], s["loss_spans"])
    )
    parsed_cols = alias_columns(
        turns=template.read(formatted), trained=array_join(trained_texts, "")
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    digest_cols = alias_columns(
        n_turns=F.size("turns").cast("long"),
        turns_sha256=sha2(array_join(lines, ""), 256),
        loss_chars=length("trained").cast("long"),
        loss_sha256=sha2("trained", 256),
        formatted_chars=length(formatted).cast("long"),
    )
    return conversations_df.select("*", *parsed_cols).select("conv_id", *digest_cols)
