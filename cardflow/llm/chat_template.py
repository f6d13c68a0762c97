"""A small template language for chat formats, compiled to Python closures.

Templates know ``{{ expression | filter }}``, ``{% for x in xs %}``, ``{% if %}``, ``{% elif %}``, ``{% else %}``
and ``{% generation %}``, which marks text that a model is trained to write. Expressions have strings,
numbers, names, fields (``x.y``), ``==``, ``!=``, ``+``, ``and``, ``or``, ``not`` and brackets. Nothing else can be
reached: a field is a dictionary entry, and filters are the ones the caller names.

A template is parsed to a syntax tree, constant parts are folded, and each node becomes a
closure that yields pieces. Pieces are made one turn at a time, so a conversation of any
length is rendered in little memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

TAG = re.compile(r"\{\{\s*(?P<value>.*?)\s*\}\}|\{%\s*(?P<block>.*?)\s*%\}", re.S)
WORD = re.compile(r"\s*(?:(?P<text>'[^']*'|\"[^\"]*\")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+|().]))")
TURN_END = None  # yielded after each pass of an outermost loop
Piece = tuple[str, bool] | None


class TemplateError(ValueError):
    """The template doesn't follow the language."""


class _Parser:
    def __init__(self, words: list[tuple[str, str]]) -> None:
        self.words, self.at = words, 0

    def peek(self, *values: str) -> bool:
        return self.at < len(self.words) and self.words[self.at][1] in values and self.words[self.at][0] != "text"

    def take(self, kind: str | None = None) -> str:
        if self.at >= len(self.words) or (kind and self.words[self.at][0] != kind):
            raise TemplateError(f"expected {kind or 'more'} after word {self.at} of {[w for _, w in self.words]}")
        self.at += 1
        return self.words[self.at - 1][1]

    def either(self, level: int = 0):
        """Operators from the loosest to the tightest: or, and, comparison, +, filter."""
        levels = (("or",), ("and",), ("==", "!="), ("+",), ("|",))
        if level == len(levels):
            return self.single()
        if level == 2 and self.peek("not"):
            self.take()
            return ("not", self.either(level))
        left = self.either(level + 1)
        while self.peek(*levels[level]):
            sign = self.take()
            left = ("filter", left, self.take("name")) if sign == "|" else (sign, left, self.either(level + 1))
        return left

    def single(self):
        if self.peek("("):
            self.take()
            inner = self.either()
            if not self.peek(")"):
                raise TemplateError("a bracket isn't closed")
            self.take()
            return inner
        kind = self.words[self.at][0] if self.at < len(self.words) else None
        word = self.take()
        if kind == "text":
            return ("constant", word[1:-1].replace("\\n", "\n"))
        if kind == "number":
            return ("constant", int(word))
        if kind != "name":
            raise TemplateError(f"unexpected {word!r}")
        node = ("name", word)
        while self.peek("."):
            self.take()
            node = ("field", node, self.take("name"))
        return node


def _expression(source: str):
    words, at = [], 0
    while source[at:].strip():
        found = WORD.match(source, at)
        if not found:
            raise TemplateError(f"cannot read {source[at:]!r}")
        words.append((found.lastgroup, found[found.lastgroup]))
        at = found.end()
    parser = _Parser(words)
    tree = parser.either()
    if parser.at < len(words):
        raise TemplateError(f"cannot read the end of {source!r}")
    return tree


OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b}


def _fold(tree, filters):
    """Replace parts of an expression that hold no name by their value."""
    kind, *parts = tree
    if kind in ("constant", "name"):
        return tree
    inner = _fold(parts[0], filters)
    if kind in ("filter", "field"):
        if kind == "filter" and parts[1] not in filters:
            raise TemplateError(f"no filter named {parts[1]!r}")
        return ("constant", filters[parts[1]](inner[1])) if kind == "filter" and inner[0] == "constant" else (kind, inner, parts[1])
    if kind == "not":
        return ("constant", not inner[1]) if inner[0] == "constant" else (kind, inner)
    other = _fold(parts[1], filters)
    if inner[0] == other[0] == "constant":
        return ("constant", OPERATORS[kind](inner[1], other[1]))
    return (kind, inner, other)


def _value(tree, filters) -> Callable[[dict], object]:
    kind, *parts = tree
    if kind == "constant":
        return lambda scope, value=parts[0]: value
    if kind == "name":
        return lambda scope, name=parts[0]: scope[name]
    inner = _value(parts[0], filters)
    if kind == "field":
        return lambda scope, name=parts[1]: inner(scope)[name]
    if kind == "filter":
        return lambda scope, change=filters[parts[1]]: change(inner(scope))
    if kind == "not":
        return lambda scope: not inner(scope)
    other, operator = _value(parts[1], filters), OPERATORS[kind]
    if kind in ("and", "or"):
        return lambda scope: (inner(scope) and other(scope)) if kind == "and" else (inner(scope) or other(scope))
    return lambda scope: operator(inner(scope), other(scope))


def _nodes(source: str) -> list[tuple[str, str]]:
    nodes, at = [], 0
    for tag in TAG.finditer(source):
        nodes += [("text", source[at:tag.start()]), (tag.lastgroup, tag[tag.lastgroup])]
        at = tag.end()
    return [node for node in [*nodes, ("text", source[at:])] if node[1]]


def _body(nodes: list, ends: tuple[str, ...], filters, marked: bool, depth: int) -> tuple[list[Callable], str]:
    """Closures up to one of ``ends``, which is returned too."""
    steps: list[Callable[[dict], Iterator[Piece]]] = []
    fixed = ""

    def close() -> None:
        nonlocal fixed
        if fixed:
            steps.append(lambda scope, piece=(fixed, marked): iter((piece,)))
            fixed = ""

    while nodes:
        kind, source = nodes.pop(0)
        word = source.split()[0] if kind == "block" else ""
        if kind == "text":
            fixed += source
        elif kind == "value":
            tree = _fold(_expression(source), filters)
            if tree[0] == "constant":
                fixed += str(tree[1])
            else:
                close()
                steps.append(lambda scope, value=_value(tree, filters): iter(((str(value(scope)), marked),)))
        elif word in ends:
            close()
            return steps, source
        elif word == "generation":
            close()
            steps += _body(nodes, ("endgeneration",), filters, True, depth)[0]
        elif word == "for":
            close()
            head = re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", source, re.S)
            if not head:
                raise TemplateError(f"cannot read {source!r}")
            inner, _ = _body(nodes, ("endfor",), filters, marked, depth + 1)
            steps.append(_loop(head[1], _value(_fold(_expression(head[2]), filters), filters), inner, depth == 0))
        elif word == "if":
            close()
            choices = []
            while word != "endif":
                test = ("constant", True) if word == "else" else _fold(_expression(source.split(None, 1)[1]), filters)
                inner, source = _body(nodes, ("elif", "else", "endif"), filters, marked, depth + 1)
                choices.append((_value(test, filters), inner))
                word = source.split()[0]
            steps.append(_choice(choices))
        else:
            raise TemplateError(f"unknown tag {source!r}")
    if ends:
        raise TemplateError(f"{ends[-1]} is missing")
    close()
    return steps, ""


def _loop(name: str, values: Callable, inner: list[Callable], outermost: bool) -> Callable:
    def run(scope: dict) -> Iterator[Piece]:
        for value in values(scope):
            own = {**scope, name: value}
            for step in inner:
                yield from step(own)
            if outermost:
                yield TURN_END
    return run


def _choice(choices: list[tuple[Callable, list[Callable]]]) -> Callable:
    def run(scope: dict) -> Iterator[Piece]:
        for test, inner in choices:
            if test(scope):
                for step in inner:
                    yield from step(scope)
                return
    return run


def compile_template(source: str, filters: dict[str, Callable[[str], str]]) -> Callable[[dict], Iterator[Piece]]:
    """A function from names to pieces (text, whether it is under the loss mask) and turn ends."""
    steps, _ = _body(_nodes(source), (), filters, False, 0)

    def render(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)
    return render
