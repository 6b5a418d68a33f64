"""Normalise chat and instruction records of different layouts into a canonical list of turns.

Each record is a JSON string. Its nested field paths are hashed into a fingerprint, which selects
the layout used to extract the turns. Supporting a new dataset only requires a new ``Layout``. The
conversion uses built-in row-level expressions, so it needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from wattsieve.functions.frames import alias_columns
from wattsieve.functions.ranking import with_row_numbers
from wattsieve.functions.skew import split_large_groups
from wattsieve.llm.frames import null_safe_key, store, unused_column_name, with_computed

TURNS_TYPE = "array<struct<role: string, text: string>>"


def _turn(role: Column, text: Column) -> Column:
    return struct(
        *alias_columns(role=coalesce(role, lit("")), text=coalesce(text, lit("")))
    )


def _text_at(value: Column, path: str) -> Column:
    """Extract the string at ``path``. A ``[]`` in the path concatenates across array elements."""
    array_path, _, element_path = path.partition("[].")
    if not element_path:
        return try_variant_get(value, f"$.{path}", "string")
    elements = try_variant_get(value, f"$.{array_path}", "array<variant>")
    return array_join(
        transform(elements, lambda element: _text_at(element, element_path)), ""
    )


@dataclass(frozen=True)
class FixedRoleTurn:
    """A fixed-role turn whose text is the non-empty values at ``paths``, joined by blank lines."""

    role: str
    paths: tuple[str, ...]
    even_if_empty: bool = True

    def turns(self, record: Column) -> Column:
        """Extract the turn as an array of at most one element."""
        texts = F.array(*[_text_at(record, path) for path in self.paths])
        turn = _turn(lit(self.role), array_join(array_remove(texts, ""), "\n\n"))
        if self.even_if_empty:
            return F.array(turn)
        return F.filter(F.array(turn), lambda t: t["text"] != "")


@dataclass(frozen=True)
class MessageArray:
    """An array of messages that each have a speaker field; ``roles`` maps speakers to roles."""

    array: str
    speaker: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, str]:
        """The paths of the speaker and text fields."""
        return f"{self.array}[].{self.speaker}", f"{self.array}[].{self.text}"

    def turns(self, record: Column) -> Column:
        """Extract one turn per message."""

        def to_turn(message: Column) -> Column:
            speaker = _text_at(message, self.speaker)
            role_cases = [
                when(speaker == name, role) for name, role in self.roles.items()
            ]
            return _turn(coalesce(*role_cases, speaker), _text_at(message, self.text))

        return transform(
            try_variant_get(record, f"$.{self.array}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A mapping from a record schema to turns. Paths in ``optional`` may be absent."""

    name: str
    parts: tuple[FixedRoleTurn | MessageArray, ...]
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        """Extract the turns from a record with this layout."""
        return concat(*[part.turns(record) for part in self.parts])

    def shapes(self) -> Iterator[tuple[str, ...]]:
        """Yield every set of field paths that matches this layout."""
        required = {path for part in self.parts for path in part.paths} - set(
            self.optional
        )
        for count in range(len(self.optional) + 1):
            for optional_paths in combinations(self.optional, count):
                yield tuple(sorted(required.union(optional_paths)))


_SYSTEM = FixedRoleTurn("system", ("system",), even_if_empty=False)
# Maps the role names used by public datasets to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM, MessageArray("messages", "role", "content")),
        ("system", "prompt"),
    ),
    Layout(
        "content_parts",
        (_SYSTEM, MessageArray("messages", "role", "content[].text")),
        ("system",),
    ),
    Layout(
        "from_value",
        (_SYSTEM, MessageArray("conversations", "from", "value", ROLE_ALIASES)),
        ("system",),
    ),
    Layout(
        "prompt_completion",
        (
            _SYSTEM,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("completion",)),
        ),
        ("system",),
    ),
    Layout(
        "prompt_response",
        (
            _SYSTEM,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("response",)),
        ),
        ("system",),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            FixedRoleTurn("user", ("instruction", "input")),
            FixedRoleTurn("assistant", ("output",)),
        ),
        ("system", "input"),
    ),
    Layout(
        "question_answer",
        (
            _SYSTEM,
            FixedRoleTurn("user", ("context", "question")),
            FixedRoleTurn("assistant", ("answer",)),
        ),
        ("system", "context"),
    ),
)


def _node(path: Column, value: Column) -> Column:
    return struct(*alias_columns(path=path, value=value))


def _children(node: Column) -> Column:
    """Expand a node into its object fields or array elements. A leaf keeps its own path."""
    path, value = node["path"], node["value"]
    fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    elements = try_variant_get(value, "$", "array<variant>")
    return coalesce(
        transform(
            fields,
            lambda entry: _node(concat_ws(".", path, entry["key"]), entry["value"]),
        ),
        transform(
            elements, lambda element: _node(concat_ws("", path, lit("[]")), element)
        ),
        F.array(_node(path, lit(None).cast("variant"))),
    )


def field_paths(record: Column, max_depth: int) -> Column:
    """The sorted, distinct paths in a variant, such as ``messages[].role``, down to ``depth``."""
    nodes = F.array(_node(lit(None).cast("string"), record))
    for _ in range(max_depth):
        nodes = flatten(transform(nodes, _children))
    return sort_array(array_distinct(array_compact(nodes["path"])))


def _fingerprint(paths: Column) -> Column:
    return xxhash64(array_join(paths, "\n"))


def _layout_names_by_paths(layouts: Sequence[Layout]) -> dict[tuple[str, ...], str]:
    layout_names = {}
    for layout in layouts:
        for paths in layout.shapes():
            if layout_names.setdefault(paths, layout.name) != layout.name:
                raise ValueError(
                    f"layouts {layout_names[paths]} and {layout.name} both fit {paths}"
                )
    return layout_names


def with_canonical_turns(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    record_col: str = "record",
) -> DataFrame:
    """Add ``field_paths``, ``fingerprint``, ``layout`` and ``turns`` columns to JSON records.

    The fingerprint only covers paths referenced by a layout, so ids and other metadata don't
    affect it. Null roles and texts become empty strings. Null, malformed and unrecognised records
    are kept with null ``layout`` and ``turns``; use their ``field_paths`` to define a new layout.
    Existing columns with the same names are overwritten.
    """
    layout_names = _layout_names_by_paths(layouts)
    parsed_col = unused_column_name(records_df, "parsed")
    known_paths = sorted({path for paths in layout_names for path in paths})
    max_depth = 2 + max(path.count(".") + path.count("[]") for path in known_paths)
    df = with_computed(records_df, parsed_col, try_parse_json(col(record_col)))
    df = with_computed(df, "field_paths", field_paths(col(parsed_col), max_depth))
    matched_paths = array_intersect("field_paths", lit(known_paths))
    df = with_computed(df, "fingerprint", _fingerprint(matched_paths))
    fingerprints = F.array(*[_fingerprint(lit(list(paths))) for paths in layout_names])
    layout_lookup = map_from_arrays(fingerprints, lit(list(layout_names.values())))
    df = with_computed(df, "layout", try_element_at(layout_lookup, col("fingerprint")))
    cases = [
        when(col("layout") == layout.name, layout.turns(col(parsed_col)))
        for layout in layouts
    ]
    return with_computed(df, "turns", coalesce(*cases).cast(TURNS_TYPE)).drop(
        parsed_col
    )


def _number_turns_by_range(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Number the turns of oversized conversations, using materialised row ids to break ties."""
    key_cols = {"chat": null_safe_key("conv_id"), "row": monotonically_increasing_id()}
    keyed_df = store(df.withColumns(key_cols))
    return with_row_numbers(keyed_df, [*order_by, "row"], "place", ["chat"]).drop(
        *key_cols
    )


def collect_turns(df: DataFrame, turns_per_segment: int = 256) -> DataFrame:
    """Aggregate rows of ``(conv_id, turn, role, text)`` into ``(conv_id, segment, turns)``.

    Each segment has at most ``turns_per_segment`` turns, however they are numbered. Null turn
    numbers sort last, and ties are broken by role and text. Duplicate rows are kept, null roles
    and texts become empty strings, and rows with a null id form one separate conversation.

    The segments of a regular conversation share a partition, so regrouping them needs no shuffle.
    A conversation that is too large for one task is spread across several.
    """
    message = _turn(col("role"), col("text")).alias("said")
    regular_df, oversized_df = split_large_groups(
        df.select("conv_id", "turn", message), ["conv_id"]
    )
    order_by = [asc_nulls_last("turn"), "said"]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order_by))
    numbered_df = regular_df.withColumn("place", row_number.cast("long"))
    if oversized_df is not None:
        numbered_df = numbered_df.unionByName(
            _number_turns_by_range(oversized_df, order_by)
        )
    segment = expr(f"(place - 1) div {int(turns_per_segment)}").alias("segment")
    turns = sort_array(collect_list(struct("place", "said")))["said"]
    return numbered_df.groupBy("conv_id", segment).agg(turns.alias("turns"))
