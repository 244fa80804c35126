"""Parser for chat templates, written in a sandboxed subset of Jinja's `{{ }}` and `{% %}` syntax.

Supported statements are `if`, `elif`, `else`, `set`, `for ... in messages` and `generation`, with
each block closed by its `end` tag. A `-` inside a tag delimiter trims the adjacent whitespace, and
`{# #}` is a comment. Expressions support literals, variables, `a.b` or `a['b']`, the `OPERATORS`
and the `FILTERS`. There are no function calls, and field access is a plain dict lookup, so
templates cannot access arbitrary Python objects.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from hearthgrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Binary operators, from lowest to highest precedence. `not` is between `and` and the comparisons.
OPERATORS = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-", "~"),
    ("%",),
)
NOT_PRECEDENCE = 2
FILTERS = ("capitalize", "length", "lower", "trim", "upper")
LITERALS = {"true": True, "false": False, "none": None}
ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
TAG_BODY_PATTERN = rf"""-?((?:{STRING_PATTERN}|[^'"])*?)-?"""
TAG_RE = re.compile(
    rf"\{{\{{{TAG_BODY_PATTERN}\}}\}}|\{{%{TAG_BODY_PATTERN}%\}}|\{{#.*?#\}}", re.DOTALL
)
TOKEN_RE = re.compile(rf"{STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
IDENTIFIER_RE = re.compile(r"[A-Za-z]\w*")


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox does not support."""


class Constant(NamedTuple):
    value: object


class Variable(NamedTuple):
    name: str


class Operation(NamedTuple):
    name: str
    operands: tuple["Expression", ...]


Expression = Constant | Variable | Operation


class Output(NamedTuple):
    value: Expression


class Assign(NamedTuple):
    name: str
    value: Expression


class Branch(NamedTuple):
    condition: Expression
    then: list["Statement"]
    otherwise: list["Statement"]


class Loop(NamedTuple):
    name: str
    body: list["Statement"]


class Generation(NamedTuple):
    body: list["Statement"]


Statement = Output | Assign | Branch | Loop | Generation


class _TagParser:
    """A recursive descent expression parser over the tokens of one tag."""

    def __init__(self, source: str):
        self.source = source
        self.tokens = ["", *reversed(TOKEN_RE.findall(source))]

    def error(self, expected: str) -> TemplateError:
        return TemplateError(
            f"Expected {expected} at {self.tokens[-1]!r} in {self.source!r}."
        )

    def take(self, *choices: str) -> str | None:
        return self.tokens.pop() if self.tokens[-1] in choices else None

    def expect(self, *choices: str) -> str:
        if (token := self.take(*choices)) is None:
            raise self.error(" or ".join(choices) or "the end")
        return token

    def name(self) -> str:
        if not IDENTIFIER_RE.fullmatch(self.tokens[-1]):
            raise self.error("a name")
        return self.tokens.pop()

    def rest(self) -> Expression:
        expr = self.expression()
        self.expect("")
        return expr

    def expression(self, precedence: int = 0) -> Expression:
        if precedence == len(OPERATORS):
            return self.suffixed()
        if precedence == NOT_PRECEDENCE and self.take("not"):
            return Operation("not", (self.expression(precedence),))
        expr = self.expression(precedence + 1)
        while operator := self.take(*OPERATORS[precedence]):
            expr = Operation(operator, (expr, self.expression(precedence + 1)))
        return expr

    def suffixed(self) -> Expression:
        expr = self.atom()
        while suffix := self.take(".", "[", "|"):
            if suffix == "|":
                expr = Operation(self.expect(*FILTERS), (expr,))
            elif suffix == ".":
                expr = Operation("field", (expr, Constant(self.name())))
            else:
                expr = Operation("field", (expr, self.expression()))
                self.expect("]")
        return expr

    def atom(self) -> Expression:
        if self.take("("):
            expr = self.expression()
            self.expect(")")
            return expr
        if self.tokens[-1].isdecimal():
            return Constant(int(self.tokens.pop()))
        if re.fullmatch(STRING_PATTERN, self.tokens[-1], re.DOTALL):
            escaped = self.tokens.pop()[1:-1]
            return Constant(
                re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), escaped)
            )
        name = self.name()
        return Constant(LITERALS[name]) if name in LITERALS else Variable(name)


def _tokenize(source: str) -> Iterator[Output | _TagParser]:
    """Yield an `Output` for each literal text or `{{ }}` tag, and a parser for each `{% %}` tag."""
    pos, trim_leading = 0, False
    for tag in (*TAG_RE.finditer(source), None):
        text = source[pos : tag and tag.start()]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}.")
        text = text.lstrip() if trim_leading else text
        yield Output(Constant(text.rstrip() if tag and tag[0][2] == "-" else text))
        if tag:
            pos, trim_leading = tag.end(), tag[0][-3] == "-"
            if tag[1] is not None:
                yield Output(_TagParser(tag[1]).rest())
            elif tag[2] is not None:
                yield _TagParser(tag[2])


def _parse_block(
    segments: Iterator, *terminators: str
) -> tuple[list[Statement], str, _TagParser | None]:
    """Parse up to one of `terminators`, returning the statements, the terminator and its tag."""
    body = []
    for segment in segments:
        if isinstance(segment, Output):
            body.append(segment)
        elif terminator := segment.take(*terminators):
            if terminator != "elif":
                segment.expect("")
            return body, terminator, segment
        else:
            body.append(_parse_statement(segment, segments))
    if terminators:
        raise TemplateError(f"A block lacks its {terminators[-1]}.")
    return body, "", None


def _parse_branch(tag: _TagParser, segments: Iterator) -> Branch:
    condition = tag.rest()
    then, keyword, tag = _parse_block(segments, "elif", "else", "endif")
    if keyword == "elif":
        return Branch(condition, then, [_parse_branch(tag, segments)])
    return Branch(
        condition, then, _parse_block(segments, "endif")[0] if keyword == "else" else []
    )


def _parse_statement(tag: _TagParser, segments: Iterator) -> Statement:
    keyword = tag.expect("if", "set", "for", "generation")
    if keyword == "if":
        return _parse_branch(tag, segments)
    if keyword == "generation":
        tag.expect("")
        return Generation(_parse_block(segments, "endgeneration")[0])
    name = tag.name()
    if keyword == "set":
        tag.expect("=")
        return Assign(name, tag.rest())
    for token in ("in", "messages", ""):
        tag.expect(token)
    return Loop(name, _parse_block(segments, "endfor")[0])


def parse(source: str) -> list[Statement]:
    """Parse a template into an abstract syntax tree."""
    return _parse_block(_tokenize(source))[0]
