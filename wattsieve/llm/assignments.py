"""Extract variable assignments from source code and configuration embedded in text.

A corpus mixes prose with fragments of many languages, so no single grammar can be assumed. The
lexer scans for assignment targets and parses the expression that follows each one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise, repeat
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*"
_TYPE = r"&?(?:[\w.]+\[)?(?:str|string|String|bytes|SecretStr)[]?]?(?:[ ]\|[ ]None)?"
TARGET = re.compile(
    rf"""
    (?: ^ [ \t]* (?P<several> {_NAME} (?: ,[ ]? {_NAME} )+ ) [ ] :?= [ ]
      | (?<![\w.-]) -{{0,2}} (?P<plain>{_NAME}) (?: \[\d*\] | [ ]string | ["']? \]? ) [ \t]*
        (?: : [ \t]* {_TYPE} [ \t]* = | := | => | =(?!=) | :(?![:/]) )
      | (?<!\S) (?: (?:\#define|ENV|setenv) [ \t]+ | -- ) (?P<declared>{_NAME}) [ \t]+ (?![-=:\s])
      | \( ["'] (?P<argument>{_NAME}) ["'] ,
      | \b (?:set|with) (?P<setter>[A-Z_]\w*) \( (?! ["'] {_NAME} ["'] , )
      | < (?P<element>{_NAME}) >
      | :// [\w.%+-]* : (?P<in_url>[^\s/@"']+) @
    ) [ \t]*
    """,
    re.VERBOSE | re.ASCII | re.MULTILINE,
)
# Optional syntax between a target and its first operand. This pattern always matches.
EXPRESSION_START = re.compile(
    r"""
    (?: (?P<bracket>[(\[]) \s* | \\? \r?\n [ \t]+ ) (?= [rbfu]{0,2} ["'] ) (?! ["'][\w.-]+["']: )
    | [|>] [-+]? \r?\n [ \t]+
    | (?:Bearer|Basic) [ ]
    |
    """,
    re.VERBOSE | re.ASCII,
)
OPERAND = re.compile(
    r"""
    (?P<prefix>[rbfu]{0,2})
    (?: (?P<fence>\"{3}|'{3}) (?P<block>(?s:.*?)) (?P=fence)
      | (?P<quote>["'`]) (?P<line>(?:(?!(?P=quote))[^\\\n]|\\.)*) (?P=quote) )
    | (?P<bare> (?: \$\{[\w.-]+\} | \{\{[ ]*[\w.-]+[ ]*\}\} | [^\s"'`,;&<>(){}\[\]=:] )+ =* )
      (?P<call>[(\[])?
    """,
    re.VERBOSE | re.ASCII,
)
CONCAT_OPERATOR = re.compile(
    r"\s*\+\s*(?=[\"'])|[ \t]*\+[ \t]*|[ \t]+\.{1,2}[ \t]+|[ \t]+(?=[\"'])"
)
CONCAT_OPERATOR_IN_BRACKETS = re.compile(rf"{CONCAT_OPERATOR.pattern}|\s+(?=[\"'])")
COMMA = re.compile(r",\s*")
PLACEHOLDER = re.compile(
    rf"\$\{{({_NAME})\}}|\{{\{{ *({_NAME}) *\}}\}}|\{{({_NAME})\}}|\$(\w+)", re.ASCII
)
# Truncate concatenated values to this length, since repeated doubling could exhaust memory.
MAX_VALUE_LENGTH = 4096


class ExpressionPart(NamedTuple):
    """Part of an expression. Resolves to the constant ``name`` if defined, else to its own text."""

    start: int
    end: int
    quoted: bool
    name: str | None = None
    is_text: bool = True


@dataclass(frozen=True, eq=False)
class Constant:
    """A value with either the source span of its literal or the constants it concatenates."""

    value: str
    quoted: bool
    span: tuple[int, int] | None = None
    parts: tuple[Constant, ...] = ()


Statement = tuple[str, list[ExpressionPart]]


def _split_interpolated(
    text: str, start: int, end: int, quoted: bool
) -> Iterator[ExpressionPart]:
    for match in PLACEHOLDER.finditer(text, start, end):
        yield ExpressionPart(start, match.start(), quoted)
        # A dollar sign within a value is more often part of a password than a variable.
        may_be_literal = match.lastindex == 4 and not match[4].isupper()
        yield ExpressionPart(
            *match.span(), quoted, match[match.lastindex], may_be_literal
        )
        start = match.end()
    yield ExpressionPart(start, end, quoted)


class _AssignmentParser:
    """Linear-time parser for the assignments in a single text."""

    def __init__(self, text: str):
        self.text, self.followed = text, set()

    def _follow(self, separator: re.Pattern, position: int) -> int | None:
        """Consume a separator and return the offset of the next operand, or None.

        Each separator is consumed only by the first expression that reaches it. Otherwise every
        target inside a long chain would reparse the rest of the chain.
        """
        if position in self.followed or not (
            match := separator.match(self.text, position)
        ):
            return None
        self.followed.add(position)
        return match.end()

    def _pieces(self, operand: re.Match) -> Iterator[ExpressionPart]:
        if not operand["bare"]:
            content_span = operand.span("block" if operand["fence"] else "line")
            yield from _split_interpolated(self.text, *content_span, True)
        elif PLACEHOLDER.search(operand["bare"]):
            yield from _split_interpolated(self.text, *operand.span("bare"), False)
        else:
            yield ExpressionPart(*operand.span("bare"), False, operand["bare"])

    def _expression(
        self, start: int, operator: re.Pattern
    ) -> tuple[list[ExpressionPart], int]:
        """Parse concatenated literals and names at ``start``; return the parts and end offset."""
        parts, end = [], start
        while (
            start
            and (operand := OPERAND.match(self.text, start))
            and not operand["call"]
        ):
            parts += self._pieces(operand)
            end = operand.end()
            start = self._follow(operator, end)
        return parts, end

    def _values(self, prefix: re.Match) -> Iterator[list[ExpressionPart]]:
        """Yield the comma-separated expressions after ``prefix``: at least one, possibly empty."""
        start = prefix.end()
        operator = CONCAT_OPERATOR_IN_BRACKETS if prefix["bracket"] else CONCAT_OPERATOR
        while start:
            parts, end = self._expression(start, operator)
            yield parts
            start = self._follow(COMMA, end)

    def statements(self) -> Iterator[Statement]:
        """Yield the target name and expression parts of each assignment."""
        for target in TARGET.finditer(self.text):
            names = target[target.lastgroup].replace(" ", "").split(",")
            prefix = EXPRESSION_START.match(self.text, target.end())
            if target["in_url"]:
                yield "url.password", list(
                    _split_interpolated(self.text, *target.span("in_url"), True)
                )
            elif prefix["bracket"] and len(names) == 1:
                yield from zip(repeat(names[0]), self._values(prefix))
            else:
                # With fewer values than names, the leading names are arguments, not targets.
                values = list(islice(self._values(prefix), len(names)))
                yield from zip(names[-len(values) :], values)


def _resolve_key_value_entries(
    text: str, statements: list[Statement]
) -> list[Statement]:
    """Assign each ``value`` entry to the name given by the preceding ``name`` or ``key`` entry."""
    resolved = list(statements)
    for i, ((target, key), (next_target, value)) in enumerate(pairwise(statements)):
        if key and target.lower() in ("key", "name") and next_target.lower() == "value":
            resolved[i] = "name", key
            resolved[i + 1] = text[key[0].start : key[-1].end], value
    return resolved


def _evaluate(
    text: str, expression: list[ExpressionPart], symbols: dict[str, Constant]
) -> Constant:
    parts, value = [], ""
    for start, end, quoted, name, is_text in expression:
        if name in symbols:
            parts.append(symbols[name])
        elif is_text and start < end:
            parts.append(Constant(text[start:end], quoted, (start, end)))
    for part in parts:
        value += part.value[: MAX_VALUE_LENGTH - len(value)]
    return Constant(value, any(part.quoted for part in parts), parts=tuple(parts))


def extract_assigned_constants(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield each assignment's target and value, with references to other constants resolved.

    Targets precede ``=``, ``:=``, ``=>`` or ``:`` and may be quoted, typed or part of a multiple
    assignment. Command-line options, XML elements, ``#define`` and ``ENV`` lines, setters, calls
    such as ``define("NAME", value)``, name/value entries and URL passwords are also recognised.
    Values may be concatenated, listed or continued on the next line, and may contain ``${name}``,
    ``$name``, ``{name}`` and ``{{ name }}`` placeholders.

    A name resolves to its most recent preceding assignment, falling back to its last one because
    configuration files may use forward references. Function results are not treated as constants.
    """
    statements = _resolve_key_value_entries(
        text, list(_AssignmentParser(text).statements())
    )
    symbols: dict[str, Constant] = {}
    for name, expression in statements:
        symbols[name] = _evaluate(text, expression, symbols)
    for name, expression in statements:
        symbols[name] = _evaluate(text, expression, symbols)
        yield name, symbols[name]
