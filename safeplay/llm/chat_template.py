"""A small template language for chat formats, compiled to Python closures.

``{{ value }}`` inserts a value, ``{% for m in messages %}`` repeats,
``{% if m.role == 'user' %}`` with ``{% else %}`` chooses, and what stands in
``{% generation %}`` is marked as the text a model learns to produce.  A value
is a quoted string or a field such as ``m.text``, and may pass through filters:
``m.text | escape``.  Fields are looked up in the given rows only and nothing
can be called, so a template cannot reach any other object.

A template is parsed into a syntax tree, constants are folded, and each node
becomes a closure that yields ``(generated, text)`` pieces.  Messages are read
one at a time, so a conversation may be longer than memory.
"""

import re
from collections.abc import Callable, Iterable, Iterator

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_LITERAL = re.compile(r"'([^']*)'|\"([^\"]*)\"")
_FIELD = re.compile(r"[A-Za-z]\w*(?:\.[A-Za-z]\w*)?")

Piece = tuple[bool, str]


class TemplateError(ValueError):
    """A template that the language does not allow."""


def _value(source: str, filters: dict) -> tuple:
    first, *names = (part.strip() for part in source.split("|"))
    if m := _LITERAL.fullmatch(first):
        tree = ("constant", m[1] if m[1] is not None else m[2])
    elif _FIELD.fullmatch(first):
        tree = ("field", *first.split("."))
    else:
        raise TemplateError(f"not a string or a field: {first}")
    for name in names:
        if name not in filters:
            raise TemplateError(f"unknown filter: {name}")
        tree = ("constant", filters[name](tree[1])) if tree[0] == "constant" else ("filter", filters[name], tree)
    return tree


def _condition(source: str, filters: dict) -> tuple:
    parts = re.split(r"\s(==|!=)\s", source)
    if len(parts) != 3:
        raise TemplateError(f"not a comparison: {source}")
    left, right = _value(parts[0], filters), _value(parts[2], filters)
    if left[0] == right[0] == "constant":
        return ("constant", (left[1] == right[1]) == (parts[1] == "=="))
    return ("equal", left, right, parts[1] == "==")


def parse(template: str, filters: dict[str, Callable[[str], str]]) -> list[tuple]:
    """The syntax tree of a template, with constants folded."""
    pieces, at = [], 0
    for m in _TAG.finditer(template):
        pieces += [("text", template[at:m.start()]), ("value", m[1].strip()) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    pieces.append(("text", template[at:]))
    pieces.reverse()

    def add(nodes: list[tuple], node: tuple) -> None:
        if node[0] == "text" and nodes and nodes[-1][0] == "text":
            node = ("text", nodes.pop()[1] + node[1])
        if node != ("text", ""):
            nodes.append(node)

    def block(ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        nodes = []
        while pieces:
            kind, source = pieces.pop()
            if kind == "value":
                tree = _value(source, filters)
                kind, source = ("text", tree[1]) if tree[0] == "constant" else ("value", tree)
            if kind == "text":
                add(nodes, ("text", source))
            elif kind == "value":
                nodes.append((kind, source))
            elif source in ends:
                return nodes, source
            elif m := re.fullmatch(r"for (\w+) in (\w+)", source):
                nodes.append(("for", m[1], m[2], block(("endfor",))[0]))
            elif source.startswith("if "):
                condition = _condition(source[3:], filters)
                then, end = block(("else", "endif"))
                other = block(("endif",))[0] if end == "else" else []
                if condition[0] == "constant":
                    for node in then if condition[1] else other:
                        add(nodes, node)
                else:
                    nodes.append(("if", condition, then, other))
            elif source == "generation":
                nodes.append(("generation", block(("endgeneration",))[0]))
            else:
                raise TemplateError(f"unexpected tag: {source}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    return block(())[0]


def _getter(tree: tuple) -> Callable[[dict], str]:
    if tree[0] == "constant":
        return lambda scope: tree[1]
    if tree[0] == "filter":
        change, inner = tree[1], _getter(tree[2])
        return lambda scope: change(inner(scope))
    name, *rest = tree[1:]
    return (lambda scope: scope[name][rest[0]]) if rest else (lambda scope: scope[name])


def _closure(node: tuple) -> Callable[[dict], Iterator[Piece]]:
    kind = node[0]
    if kind == "text":
        return lambda scope: iter(((False, node[1]),))
    if kind == "value":
        get = _getter(node[1])
        return lambda scope: iter(((False, get(scope)),))
    if kind == "generation":
        inside = _sequence(node[1])
        return lambda scope: ((True, text) for _, text in inside(scope))
    if kind == "for":
        name, of, body = node[1], node[2], _sequence(node[3])
        return lambda scope: (piece for item in scope[of] for piece in body({**scope, name: item}))
    left, right, equal = _getter(node[1][1]), _getter(node[1][2]), node[1][3]
    then, other = _sequence(node[2]), _sequence(node[3])
    return lambda scope: (then if (left(scope) == right(scope)) == equal else other)(scope)


def _sequence(nodes: list[tuple]) -> Callable[[dict], Iterator[Piece]]:
    closures = [_closure(node) for node in nodes]
    return lambda scope: (piece for run in closures for piece in run(scope))


def compile_template(template: str, filters: dict[str, Callable[[str], str]]) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function that renders messages as ``(generated, text)`` pieces."""
    run = _sequence(parse(template, filters))
    return lambda messages: run({"messages": messages})
