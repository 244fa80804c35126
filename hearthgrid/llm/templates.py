"""Chat template compiler: constant-folds the syntax tree, then compiles it to closures."""

import operator
from collections.abc import Callable, Mapping, Sequence

from hearthgrid.llm.syntax import (
    Assign,
    Branch,
    Constant,
    Expression,
    Generation,
    Loop,
    Operation,
    Output,
    Statement,
    TemplateError,
    Variable,
    parse,
)
from hearthgrid.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


# Allowlist of the operations available to templates.
OPERATIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, modulus: int(number) % modulus,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "field": lambda record, name: (
        record.get(name) if isinstance(record, dict) else None
    ),
    "capitalize": str.capitalize,
    "length": len,
    "lower": str.lower,
    "trim": str.strip,
    "upper": str.upper,
}


def fold_expression(node: Expression, bindings: Mapping[str, Expression]) -> Expression:
    """Constant-fold an expression.

    `bindings` maps each defined name to a `Constant` if its value is known, or else a `Variable`.
    """
    match node:
        case Variable(name):
            if name not in bindings:
                raise TemplateError(f"The variable {name!r} is not defined.")
            return bindings[name]
        case Operation("and" | "or" as name, (left, right)):
            left = fold_expression(left, bindings)
            if not isinstance(left, Constant):
                return Operation(name, (left, fold_expression(right, bindings)))
            return (
                fold_expression(right, bindings)
                if bool(left.value) == (name == "and")
                else left
            )
        case Operation(name, operands):
            operands = tuple(fold_expression(operand, bindings) for operand in operands)
            if all(isinstance(operand, Constant) for operand in operands):
                return Constant(
                    OPERATIONS[name](*(operand.value for operand in operands))
                )
            return Operation(name, operands)
    return node


def _fold_statement(
    node: Statement, bindings: dict[str, Expression]
) -> list[Statement]:
    match node:
        case Output(value):
            return [Output(fold_expression(value, bindings))]
        case Assign(name, value):
            value = fold_expression(value, bindings)
            bindings[name] = value if isinstance(value, Constant) else Variable(name)
            return [Assign(name, value)]
        case Generation(body):
            return [Generation(fold(body, bindings))]
        case Loop(name, body):
            return [
                Loop(
                    name,
                    fold(
                        body,
                        bindings | {name: Variable(name), "loop": Variable("loop")},
                    ),
                )
            ]
        case Branch(condition, then, otherwise):
            condition = fold_expression(condition, bindings)
            if isinstance(condition, Constant):
                return fold(then if condition.value else otherwise, bindings)
            scopes = dict(bindings), dict(bindings)
            branch = Branch(
                condition, fold(then, scopes[0]), fold(otherwise, scopes[1])
            )
            assigned = {
                name
                for scope in scopes
                for name in scope
                if scope[name] is not bindings.get(name)
            }
            bindings.update({name: Variable(name) for name in assigned})
            return [branch]


def fold(body: Sequence[Statement], bindings: dict[str, Expression]) -> list[Statement]:
    """Fold constants, eliminate dead branches and merge adjacent constant outputs."""
    folded = []
    for node in (
        part for statement in body for part in _fold_statement(statement, bindings)
    ):
        match folded[-1:], node:
            case _, Output(Constant("" | None)):
                continue
            case [Output(Constant(left))], Output(Constant(right)):
                folded[-1] = Output(Constant(_to_text(left) + _to_text(right)))
            case _:
                folded.append(node)
    return folded


class RenderBuffer:
    """A buffer that accumulates rendered text and the spans written by `generation` blocks."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        """Append text to the buffer."""
        self.pieces.append(text)
        self.length += len(text)


RenderStep = Callable[[dict, RenderBuffer], None]


def _compile_expression(node: Expression) -> Callable[[dict], object]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Variable(name):
            return lambda scope: scope.get(name)
        case Operation(name, (operand,)):
            op, evaluate = OPERATIONS[name], _compile_expression(operand)
            return lambda scope: op(evaluate(scope))
    left, right = map(_compile_expression, node.operands)
    if node.name == "and":
        return lambda scope: left(scope) and right(scope)
    if node.name == "or":
        return lambda scope: left(scope) or right(scope)
    op = OPERATIONS[node.name]
    return lambda scope: op(left(scope), right(scope))


def _compile_statement(node: Statement) -> RenderStep:
    match node:
        case Output(value):
            evaluate = _compile_expression(value)
            return lambda scope, out: out.write(_to_text(evaluate(scope)))
        case Assign(name, value):
            evaluate = _compile_expression(value)
            return lambda scope, out: scope.update({name: evaluate(scope)})
        case Branch(condition, then, otherwise):
            predicate = _compile_expression(condition)
            render_then = _compile_block(then)
            render_else = _compile_block(otherwise)
            return lambda scope, out: (
                render_then if predicate(scope) else render_else
            )(scope, out)
        case Generation(body):
            render_body = _compile_block(body)

            def render_generation(scope: dict, out: RenderBuffer) -> None:
                start, n_prior_spans = out.length, len(out.spans)
                render_body(scope, out)
                out.spans[n_prior_spans:] = [(start, out.length)]

            return render_generation
    raise TemplateError("The loop over the messages cannot stand inside another block.")


def _compile_block(body: Sequence[Statement]) -> RenderStep:
    steps = [_compile_statement(node) for node in body]

    def render_block(scope: dict, out: RenderBuffer) -> None:
        for step in steps:
            step(scope, out)

    return render_block


class Template:
    """A compiled chat template: one loop over `messages`, with an optional prefix and suffix.

    Each message has `role` and `content`, and `loop` exposes `index`, `index0`, `first`, `last` and
    `length`. `constants`, such as `bos_token` or `add_generation_prompt`, are folded at compile
    time. Variables set in the loop are scoped to one iteration, so chunks of a conversation can be
    rendered independently.
    """

    def __init__(
        self, source: str, constants: Mapping[str, str | int | bool] | None = None
    ):
        bindings = {name: Constant(value) for name, value in (constants or {}).items()}
        body = fold(parse(source), bindings)
        loop_indices = [i for i, node in enumerate(body) if isinstance(node, Loop)]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template needs exactly one outermost loop over the messages."
            )
        (loop_idx,) = loop_indices
        self._name = body[loop_idx].name
        self._each = _compile_block(body[loop_idx].body)
        self._opening = _compile_block(body[:loop_idx])
        self._closing = _compile_block(body[loop_idx + 1 :])

    def render(
        self, messages: Sequence[dict], start_index: int = 0, total: int | None = None
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render `messages` and return the text and its generation spans.

        `messages` may be a chunk beginning at `start_index` in a conversation of `total` messages.
        """
        total = len(messages) if total is None else total
        scope, out = {}, RenderBuffer()
        self._opening(scope, RenderBuffer() if start_index else out)
        for index, message in enumerate(messages, start_index):
            position = {"index": index + 1, "index0": index, "length": total}
            loop = position | {"first": index == 0, "last": index == total - 1}
            self._each(scope | {self._name: message, "loop": loop}, out)
        if start_index + len(messages) == total:
            self._closing(scope, out)
        return "".join(out.pieces), out.spans
