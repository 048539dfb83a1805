"""A small template language for conversations, compiled to Python closures.

    {{ expression }}                                  inserts a value
    {% for turn in turns %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}          marks text that a model learns to write

Expressions have names, ``value.field``, ``value[index]``, constants,
comparisons, ``and``/``or``/``not``, ``+``, ``a if c else b`` and ``value | filter``.
Nothing else is accepted, so a template cannot reach Python objects: fields
are looked up in dictionaries only, and filters are those that the caller gives.

A template becomes a syntax tree; parts that depend on no name are computed
once, and every node that is left becomes a closure.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
FOR = re.compile(r"(\w+)\s+in\s+(.+)", re.DOTALL)
COMPARE = {
    ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt,
    ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b,
}

Scope = Mapping[str, object]
Filters = Mapping[str, Callable[[object], object]]


class TemplateError(ValueError):
    """The template uses something that the language does not have."""


@dataclass
class Rendered:
    """Text under construction; ``spans`` are the (start, end) of generated text in code points."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.parts)


# Syntax tree. Literal text is an Insert of a constant.


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Computed:
    value: Callable[[Scope], object]


Expression = Constant | Computed


@dataclass(frozen=True)
class Insert:
    value: Expression


@dataclass(frozen=True)
class Loop:
    name: str
    items: Expression
    body: list


@dataclass(frozen=True)
class Choice:
    test: Expression
    body: list
    otherwise: list


@dataclass(frozen=True)
class Generation:
    body: list


def _get(part: Expression) -> Callable[[Scope], object]:
    return (lambda _: part.value) if isinstance(part, Constant) else part.value


def _apply(function: Callable, *parts: Expression) -> Expression:
    """The function's result on the parts: computed now if all are constants."""
    if all(isinstance(part, Constant) for part in parts):
        return Constant(function(*(part.value for part in parts)))
    gets = [_get(part) for part in parts]
    if len(gets) == 1:
        only = gets[0]
        return Computed(lambda scope: function(only(scope)))
    return Computed(lambda scope: function(*(get(scope) for get in gets)))


def _field(key: object) -> Callable[[object], object]:
    def get(value: object) -> object:
        if not isinstance(value, (Mapping, list, tuple, str)) or isinstance(key, str) and not isinstance(value, Mapping):
            raise TemplateError(f"no field {key!r} in a value of type {type(value).__name__}")
        return value.get(key) if isinstance(value, Mapping) else value[key]

    return get


def _either(test: Expression, yes: Expression, no: Expression) -> Expression:
    if isinstance(test, Constant):
        return yes if test.value else no
    holds, a, b = _get(test), _get(yes), _get(no)
    return Computed(lambda scope: a(scope) if holds(scope) else b(scope))


def parse_expression(source: str, filters: Filters) -> Expression:
    """The expression with its constant parts computed."""

    def build(node: ast.expr) -> Expression:
        match node:
            case ast.Constant(value=value):
                return Constant(value)
            case ast.Name(id="true" | "false" | "none" as name):
                return Constant({"true": True, "false": False}.get(name))
            case ast.Name(id=name):
                return Computed(operator.itemgetter(name))
            case ast.Attribute(value=value, attr=name):
                return _apply(_field(name), build(value))
            case ast.Subscript(value=value, slice=ast.Constant(value=key)):
                return _apply(_field(key), build(value))
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
                return _apply(filters[name], build(left))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return _apply(operator.add, build(left), build(right))
            case ast.UnaryOp(op=ast.Not(), operand=operand):
                return _apply(operator.not_, build(operand))
            case ast.BoolOp(op=op, values=[first, *rest]):
                result = build(first)
                for value in map(build, rest):
                    result = _either(result, value, result) if isinstance(op, ast.And) else _either(result, result, value)
                return result
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARE:
                return _apply(COMPARE[type(op)], build(left), build(right))
            case ast.IfExp(test=test, body=body, orelse=orelse):
                return _either(build(test), build(body), build(orelse))
        raise TemplateError(f"not allowed in a template: {source.strip()!r}")

    try:
        return build(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"cannot read {source.strip()!r}") from error


def parse(source: str, filters: Filters) -> list:
    """The template's syntax tree."""
    pieces, at = [], 0
    for tag in TAG.finditer(source):
        pieces += [("text", source[at : tag.start()]), ("insert", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    pieces = iter([*pieces, ("text", source[at:]), ("tag", "")])

    def block(*ends: str) -> tuple[list, str]:
        nodes: list = []
        for kind, value in pieces:
            word, _, rest = value.partition(" ")
            if kind == "text":
                nodes.append(Insert(Constant(value)))
            elif kind == "insert":
                nodes.append(Insert(parse_expression(value, filters)))
            elif word in ends:
                return nodes, value
            elif word == "for" and (loop := FOR.fullmatch(rest.strip())):
                nodes.append(Loop(loop[1], parse_expression(loop[2], filters), block("endfor")[0]))
            elif word == "if":
                nodes.append(choice(rest))
            elif word == "generation":
                nodes.append(Generation(block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected {value!r}" if value else f"missing {' or '.join(ends)}")
        raise TemplateError("the template goes on after its end")

    def choice(test: str) -> Choice:
        body, end = block("elif", "else", "endif")
        word, _, rest = end.partition(" ")
        otherwise = [choice(rest)] if word == "elif" else block("endif")[0] if word == "else" else []
        return Choice(parse_expression(test, filters), body, otherwise)

    return block("")[0]


def fold(nodes: list) -> list:
    """The same tree with decided choices resolved and neighbouring constant text joined."""
    folded: list = []
    for node in nodes:
        match node:
            case Choice(test=Constant(value=value)):
                new = fold(node.body if value else node.otherwise)
            case Choice():
                new = [Choice(node.test, fold(node.body), fold(node.otherwise))]
            case Loop():
                new = [Loop(node.name, node.items, fold(node.body))]
            case Generation():
                new = [Generation(fold(node.body))]
            case Insert(value=Constant(value=value)):
                new = [Insert(Constant(_string(value)))] if _string(value) else []
            case _:
                new = [node]
        for item in new:
            match folded[-1:], item:
                case [Insert(value=Constant(value=before))], Insert(value=Constant(value=after)):
                    folded[-1] = Insert(Constant(before + after))
                case _:
                    folded.append(item)
    return folded


def _string(value: object) -> str:
    return "" if value is None else str(value)


def _closure(nodes: list) -> Callable[[dict, Rendered], None]:
    steps = [_step(node) for node in nodes]

    def run(scope: dict, out: Rendered) -> None:
        for step in steps:
            step(scope, out)

    return run


def _step(node: object) -> Callable[[dict, Rendered], None]:
    match node:
        case Insert(value=Constant(value=text)):
            return lambda scope, out: out.add(text)
        case Insert(value=Computed(value=get)):
            return lambda scope, out: out.add(_string(get(scope)))
        case Loop(name=name, items=items):
            body, each = _closure(node.body), _get(_apply(list, items))

            def loop(scope: dict, out: Rendered) -> None:
                for item in each(scope):
                    body({**scope, name: item}, out)

            return loop
        case Choice(test=test):
            yes, no, holds = _closure(node.body), _closure(node.otherwise), test.value
            return lambda scope, out: (yes if holds(scope) else no)(scope, out)
        case Generation():
            body = _closure(node.body)

            def mark(scope: dict, out: Rendered) -> None:
                start = out.length
                body(scope, out)
                out.spans.append((start, out.length))

            return mark
    raise TemplateError(f"unknown part {node!r}")


def compile_template(source: str, filters: Filters) -> Callable[[Scope], Rendered]:
    """A function that renders the template with the given names."""
    run = _closure(fold(parse(source, filters)))

    def render(scope: Scope) -> Rendered:
        out = Rendered()
        run(dict(scope), out)
        return out

    return render
