"""Compile a chat template by folding constants and converting each AST node to a Python closure.

Templates are sandboxed by construction: names resolve at compile time to caller-supplied constants
or fields of the current turn, and only the operations defined here are available. Literal template
text is emitted verbatim, while values that depend on the conversation are escaped.
"""

import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from batchbook.llm.template_syntax import (
    Branch,
    Constant,
    Generation,
    Loop,
    Operation,
    Output,
    TemplateError,
    Variable,
    parse,
)


def _to_string(value) -> str:
    return "" if value is None else str(value)


OPERATIONS = {
    "if": lambda test, then, otherwise: then if test else otherwise,
    "or": lambda left, right: left or right,
    "and": lambda left, right: left and right,
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda substring, string: _to_string(substring) in _to_string(string),
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: _to_string(left) + _to_string(right),
    "%": lambda left, right: operator.index(left) % right,
    "|trim": lambda value: _to_string(value).strip(),
    "|upper": lambda value: _to_string(value).upper(),
    "|lower": lambda value: _to_string(value).lower(),
    "|capitalize": lambda value: _to_string(value).capitalize(),
    "|length": lambda value: len(_to_string(value)),
}


class Turn(NamedTuple):
    """A message with its zero-based index and the number of turns in its conversation."""

    role: str
    text: str
    index: int
    n_turns: int


MESSAGE_FIELDS = {
    "role": lambda turn: turn.role,
    "text": lambda turn: turn.text,
    "content": lambda turn: turn.text,
}
LOOP_FIELDS = {
    "loop.index0": lambda turn: turn.index,
    "loop.index": lambda turn: turn.index + 1,
    "loop.first": lambda turn: turn.index == 0,
    "loop.last": lambda turn: turn.index == turn.n_turns - 1,
    "loop.length": lambda turn: turn.n_turns,
}


def fold_constants(statements: tuple, constants: Mapping[str, object]) -> tuple:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literal text."""
    folded = []
    for node in (
        node
        for statement in statements
        for node in _fold_statement(statement, constants)
    ):
        match folded[-1:], node:
            case _, Output(Constant("")):
                pass
            case [Output(Constant(previous_text))], Output(Constant(text)):
                folded[-1] = Output(Constant(previous_text + text))
            case _:
                folded.append(node)
    return tuple(folded)


def _fold_statement(statement, constants: Mapping[str, object]) -> Iterator:
    match statement:
        case Output(value):
            yield from _fold_output(_fold_value(value, constants), constants)
        case Branch(test, then, otherwise):
            test = _fold_value(test, constants)
            if isinstance(test, Constant):
                yield from fold_constants(then if test.value else otherwise, constants)
            else:
                yield Branch(
                    test,
                    fold_constants(then, constants),
                    fold_constants(otherwise, constants),
                )
        case Loop(variable, body):
            yield Loop(variable, fold_constants(body, constants))
        case Generation(body):
            yield Generation(fold_constants(body, constants))


def _fold_output(value, constants: Mapping[str, object]) -> tuple:
    """Split an expression into separate outputs so that its constant parts are not escaped."""
    match value:
        case Constant(literal):
            return (Output(Constant(_to_string(literal))),)
        case Operation("if", (test, then, otherwise)):
            return fold_constants(
                (Branch(test, (Output(then),), (Output(otherwise),)),), constants
            )
        case Operation("~" | "+", operands) if _is_text(value):
            return fold_constants(tuple(map(Output, operands)), constants)
    return (Output(value),)


def _is_text(value) -> bool:
    match value:
        case Constant(str()) | Operation("~"):
            return True
        case Operation("+", operands):
            return any(map(_is_text, operands))
    return False


def _fold_value(value, constants: Mapping[str, object]):
    match value:
        case Variable(path) if path in constants:
            return Constant(constants[path])
        case Operation(name, _) if name not in OPERATIONS:
            raise TemplateError(f"there is no filter called {name[1:]}")
        case Operation(name, operands):
            return _fold_operation(
                name, tuple(_fold_value(operand, constants) for operand in operands)
            )
    return value


def _fold_operation(name: str, operands: tuple):
    match name, operands:
        case "if", (Constant(literal), then, otherwise):
            return then if literal else otherwise
        case "and" | "or", (Constant(literal) as left, right):
            return right if bool(literal) == (name == "and") else left
    if not all(isinstance(operand, Constant) for operand in operands):
        return Operation(name, operands)
    try:
        return Constant(OPERATIONS[name](*[operand.value for operand in operands]))
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"{name} can't be applied: {error}") from error


class RenderBuffer:
    """Accumulates rendered text and the spans produced by generation blocks."""

    def __init__(self):
        self.pieces, self.length, self.spans = [], 0, []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


RenderStep = Callable[[Turn | None, RenderBuffer], None]


class ChatTemplate:
    """A compiled chat template.

    Args:
        source: Template source with exactly one loop over ``messages``. The loop must not be
            inside a branch that remains after constant folding.
        control_strings: Strings that must never appear in a conversation's text. Their first
            character is escaped there as ``\\<hex>;``, as is every backslash.
        constants: Values for other variables, such as ``bos_token`` or ``add_generation_prompt``.
    """

    def __init__(self, source: str, control_strings: Sequence[str] = (), **constants):
        self.statements = fold_constants(parse(source), constants)
        self._unsafe = _build_escape_pattern(control_strings)
        loop_indices = [
            index
            for index, statement in enumerate(self.statements)
            if isinstance(statement, Loop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError("a template needs exactly one loop over messages")
        loop = self.statements[loop_indices[0]]
        fields = {
            f"{loop.variable}.{name}": getter for name, getter in MESSAGE_FIELDS.items()
        }
        self._opening = self._block(self.statements[: loop_indices[0]], {})
        self._each_turn = self._block(loop.body, fields | LOOP_FIELDS)
        self._closing = self._block(self.statements[loop_indices[0] + 1 :], {})

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        first_index: int = 0,
        n_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) pairs and return the text and its generation spans in code points.

        ``messages`` may be a slice, starting at ``first_index``, of a conversation with ``n_turns``
        turns. Concatenating the text of consecutive slices gives the text of the full conversation.
        """
        n_turns = len(messages) if n_turns is None else n_turns
        buffer = RenderBuffer()
        if first_index == 0:
            self._opening(None, buffer)
        for index, (role, text) in enumerate(messages, first_index):
            self._each_turn(Turn(role, text, index, n_turns), buffer)
        if first_index + len(messages) == n_turns:
            self._closing(None, buffer)
        return "".join(buffer.pieces), buffer.spans

    def escape(self, text: str) -> str:
        """Escape backslashes, control strings and any trailing prefix of a control string."""
        return self._unsafe.sub(lambda match: f"\\{ord(match[0]):x};", text)

    def _block(
        self, statements: tuple, scope: Mapping, in_generation: bool = False
    ) -> RenderStep:
        steps = [
            self._step(statement, scope, in_generation) for statement in statements
        ]

        def render_block(turn: Turn | None, buffer: RenderBuffer) -> None:
            for step in steps:
                step(turn, buffer)

        return render_block

    def _step(self, statement, scope: Mapping, in_generation: bool) -> RenderStep:
        match statement:
            case Output(Constant(text)):
                return lambda turn, buffer: buffer.write(text)
            case Output(value):
                evaluate = _compile_expression(value, scope)
                escape = self.escape
                return lambda turn, buffer: buffer.write(
                    escape(_to_string(evaluate(turn)))
                )
            case Branch(test, then, otherwise):
                predicate = _compile_expression(test, scope)
                then_step, else_step = (
                    self._block(branch, scope, in_generation)
                    for branch in (then, otherwise)
                )
                return lambda turn, buffer: (
                    then_step if predicate(turn) else else_step
                )(turn, buffer)
            case Generation(body) if not in_generation:
                return _wrap_generation_block(
                    self._block(body, scope, in_generation=True)
                )
        raise TemplateError(
            f"a {type(statement).__name__.lower()} block can't be nested here"
        )


def unescape(text: str) -> str:
    """Undo `ChatTemplate.escape`."""
    return re.sub(r"\\([0-9a-f]+);", lambda match: chr(int(match[1], 16)), text)


def _build_escape_pattern(control_strings: Sequence[str]) -> re.Pattern:
    if any(re.search(r"^[0-9a-f;]|\\|\A\Z", control) for control in control_strings):
        raise TemplateError("a control string must not look like part of an escape")
    alternatives = [r"\\"]
    for control in control_strings:
        partial_patterns = [
            re.escape(control[1:end]) + r"\Z" for end in range(1, len(control))
        ]
        alternatives.append(
            f"{re.escape(control[0])}(?={'|'.join([*partial_patterns, re.escape(control[1:])])})"
        )
    return re.compile("|".join(alternatives))


def _wrap_generation_block(body: RenderStep) -> RenderStep:
    def render_and_record_span(turn: Turn | None, buffer: RenderBuffer) -> None:
        start = buffer.length
        body(turn, buffer)
        if buffer.length > start:
            buffer.spans.append((start, buffer.length))

    return render_and_record_span


def _compile_expression(value, scope: Mapping) -> Callable[[Turn], object]:
    match value:
        case Constant(literal):
            return lambda turn: literal
        case Variable(path) if path in scope:
            return scope[path]
        case Operation(name, operands):
            op = OPERATIONS[name]
            evaluators = [_compile_expression(operand, scope) for operand in operands]
            return lambda turn: op(*[evaluate(turn) for evaluate in evaluators])
    raise TemplateError(f"{value.path} is not known here")
