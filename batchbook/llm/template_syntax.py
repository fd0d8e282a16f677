"""Parser and abstract syntax tree (AST) for the chat template language.

The language is a small subset of Jinja: ``{{ value }}``, ``{# comments #}``, ``{% if %}`` with
``elif`` and ``else``, ``{% for name in messages %}``, and ``{% generation %}`` to mark the text a
model is trained to generate. A ``-`` inside a tag's braces strips whitespace on that side.
Expressions consist of string literals, integers, variables and their fields, combined with
``~ + - %``, comparisons, ``in``, ``and``, ``or``, ``not``, ``a if b else c`` and filters. Function
calls are not supported.
"""

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

TAG_PATTERN = re.compile(
    r"""\{\#.*?\#\}
      | \{(?P<kind>[{%]) (?P<trim_before>-?)
        (?P<inside>(?:'(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | [^'"])*?)
        (?P<trim_after>-?) (?P<closer>[}%])\}""",
    re.DOTALL | re.VERBOSE,
)
TOKEN_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|\w+|[=!<>]=|\S""", re.DOTALL
)
STRING_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
LITERALS = {"true": True, "false": False, "none": None}

# Operators from lowest to highest precedence.
PRECEDENCE = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-"),
    ("~",),
    ("%",),
)


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    """A variable reference with optional field access, such as ``message.role``."""

    path: str


@dataclass(frozen=True)
class Operation:
    """An operator or filter applied to its operands."""

    name: str
    operands: tuple


@dataclass(frozen=True)
class Output:
    value: Constant | Variable | Operation


@dataclass(frozen=True)
class Branch:
    test: Constant | Variable | Operation
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Loop:
    variable: str
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def parse(source: str) -> tuple:
    """Parse a template into a tuple of statements."""
    return _block(_tokenize_template(source), ())[0]


def _tokenize_template(source: str) -> Iterator[Output | deque]:
    """Yield `Output` nodes for literal text and expression tags, and tokens for block tags."""
    pos, strip_leading = 0, False
    for tag in [*TAG_PATTERN.finditer(source), None]:
        text = source[pos : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if strip_leading else text
        yield Output(Constant(text.rstrip() if tag and tag["trim_before"] else text))
        if not tag:
            return
        pos = tag.end()
        strip_leading = bool(tag["trim_after"])
        if tag["kind"]:
            tokens = deque(TOKEN_PATTERN.findall(tag["inside"]))
            if (tag["kind"] == "%") != (tag["closer"] == "%"):
                raise TemplateError(f"the braces of {tag[0]!r} don't match")
            yield (
                tokens if tag["kind"] == "%" else Output(_parse_full_expression(tokens))
            )


def _block(stream: Iterator, end_tags: tuple[str, ...]) -> tuple[tuple, deque | None]:
    """Parse up to one of ``end_tags`` and return the statements and that tag's tokens."""
    statements = []
    for item in stream:
        if isinstance(item, Output):
            statements.append(item)
        elif item and item[0] in end_tags:
            if len(item) > 1 and item[0] != "elif":
                raise TemplateError(f"nothing may follow {item[0]}")
            return tuple(statements), item
        else:
            statements.append(_parse_statement(item, stream))
    if end_tags:
        raise TemplateError(f"{end_tags[-1]} is missing")
    return tuple(statements), None


def _parse_statement(tag: deque, stream: Iterator) -> Branch | Loop | Generation:
    match list(tag):
        case ["if", *_]:
            return _parse_branch(tag, stream)
        case ["for", variable, "in", "messages"] if variable.isidentifier():
            return Loop(variable, _block(stream, ("endfor",))[0])
        case ["generation"]:
            return Generation(_block(stream, ("endgeneration",))[0])
    raise TemplateError(f"unexpected tag: {' '.join(tag)}")


def _parse_branch(tag: deque, stream: Iterator) -> Branch:
    tag.popleft()
    test = _parse_full_expression(tag)
    then, end_tag = _block(stream, ("elif", "else", "endif"))
    if end_tag[0] == "elif":
        return Branch(test, then, (_parse_branch(end_tag, stream),))
    return Branch(
        test, then, _block(stream, ("endif",))[0] if end_tag[0] == "else" else ()
    )


def _parse_full_expression(tokens: deque):
    expr = _parse_expression(tokens)
    if tokens:
        raise TemplateError(f"unexpected {tokens[0]!r}")
    return expr


def _parse_expression(tokens: deque):
    expr = _parse_operation(tokens)
    if not _accept_token(tokens, "if"):
        return expr
    test = _parse_operation(tokens)
    otherwise = (
        _parse_expression(tokens) if _accept_token(tokens, "else") else Constant("")
    )
    return Operation("if", (test, expr, otherwise))


def _parse_operation(tokens: deque, level: int = 0):
    if level == len(PRECEDENCE):
        expr = _parse_operand(tokens)
        while _accept_token(tokens, "|"):
            expr = Operation(f"|{_next_token(tokens)}", (expr,))
        return expr
    if PRECEDENCE[level] == ("not",):
        if _accept_token(tokens, "not"):
            return Operation("not", (_parse_operation(tokens, level),))
        return _parse_operation(tokens, level + 1)
    expr = _parse_operation(tokens, level + 1)
    while op := _accept_token(tokens, *PRECEDENCE[level]):
        expr = Operation(op, (expr, _parse_operation(tokens, level + 1)))
    return expr


def _parse_operand(tokens: deque):
    token = _next_token(tokens)
    if token == "(":
        expr = _parse_expression(tokens)
        if not _accept_token(tokens, ")"):
            raise TemplateError("a bracket is not closed")
        return expr
    if token[0] in "'\"":
        return Constant(
            re.sub(r"\\(.)", lambda m: STRING_ESCAPES.get(m[1], m[1]), token[1:-1])
        )
    if token.isdecimal():
        return Constant(int(token))
    if token in LITERALS:
        return Constant(LITERALS[token])
    if not token.isidentifier():
        raise TemplateError(f"unexpected {token!r}")
    while accessor := _accept_token(tokens, ".", "["):
        token += "." + _next_token(tokens).strip("'\"")
        if accessor == "[" and not _accept_token(tokens, "]"):
            raise TemplateError("a bracket is not closed")
    return Variable(token)


def _accept_token(tokens: deque, *expected: str) -> str | None:
    return tokens.popleft() if tokens and tokens[0] in expected else None


def _next_token(tokens: deque) -> str:
    if not tokens:
        raise TemplateError("a value is missing")
    return tokens.popleft()
