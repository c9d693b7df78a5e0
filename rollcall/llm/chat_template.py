"""Formats conversations for training with a small, sandboxed template language.

A template is text with ``{{ expression }}`` and the blocks ``{% for x in list %}``,
``{% if %} / {% elif %} / {% else %}`` and ``{% generation %}``; the last marks what a model
learns to write. Expressions have strings, numbers, names, ``a.b``, ``a['b']``, ``+``, ``==``,
``!=``, ``not``, ``and``, ``or``, brackets and filters (``text | escape``). They see only what
the caller passes in: names lead to dictionary entries, never to Python attributes or calls.

``compile_template`` parses a template into a syntax tree, folds its constants and turns it
into Python closures. These yield text piece by piece, so a conversation is never held whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
CHAT = (
    "{% for m in messages %}" + TURN + "{{ m.role | escape }}" + BODY
    + "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    + "{% else %}{{ m.text | escape }}{% endif %}" + END + "{% endfor %}"
)
#: Characters after which the output goes on in another row.
PART_CHARS = 1 << 18

Piece = tuple[str, bool]  # text, and whether it lies in a generation block
Render = Callable[[dict, bool], Iterator[Piece]]


def escape(text: str) -> str:
    """Makes sure that no ``<|`` is left, so that texts never hold a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class TemplateError(ValueError):
    """A template that does not follow the language, or names what is not there."""


TOKEN = re.compile(r"""\s*(?:(?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[.+|()\[\]]))""")
ESCAPES = {"n": "\n", "t": "\t"}


class _Expression:
    """Parses one expression into a tree of tuples: ``(kind, parts...)``."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        source, at = source.strip(), 0
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tree = self.choice("or")
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")

    def take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "string" and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def need(self, value: str) -> None:
        if not self.take(value):
            raise TemplateError(f"expected {value!r}")

    def choice(self, word: str) -> tuple:
        below = (lambda: self.choice("and")) if word == "or" else self.negation
        tree = below()
        while self.take(word):
            tree = (word, tree, below())
        return tree

    def negation(self) -> tuple:
        return ("not", self.negation()) if self.take("not") else self.comparison()

    def comparison(self) -> tuple:
        tree = self.total()
        while sign := self.take("==", "!="):
            tree = (sign, tree, self.total())
        return tree

    def total(self) -> tuple:
        tree = self.filtered()
        while self.take("+"):
            tree = ("+", tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.entry()
        while self.take("|"):
            name = self.tokens.pop(0)[1] if self.tokens else ""
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            tree = ("filter", tree, name)
        return tree

    def entry(self) -> tuple:
        tree = self.atom()
        while sign := self.take(".", "["):
            if sign == "[":
                tree = ("entry", tree, self.choice("or"))
                self.need("]")
            elif self.tokens and self.tokens[0][0] == "name":
                tree = ("entry", tree, ("constant", self.tokens.pop(0)[1]))
            else:
                raise TemplateError("expected a name after '.'")
        return tree

    def atom(self) -> tuple:
        if self.take("("):
            tree = self.choice("or")
            self.need(")")
            return tree
        kind, value = self.tokens.pop(0) if self.tokens else ("end", "end")
        if kind == "string":
            return ("constant", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), value[1:-1]))
        if kind == "number":
            return ("constant", int(value))
        if kind == "name":
            return ("constant", value == "true") if value in ("true", "false") else ("name", value)
        raise TemplateError(f"unexpected {value!r}")


def parse(template: str) -> list[tuple]:
    """The blocks of a template as a tree of tuples."""
    parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S)
    tree, end = _block(parts[::-1], ())
    return tree


def _block(parts: list[str], ends: tuple[str, ...]) -> tuple[list[tuple], str]:
    """Blocks up to one of the tags ``ends``, and that tag. ``parts`` is used up from its end."""
    tree: list[tuple] = []
    while parts:
        part = parts.pop()
        if part.startswith("{{"):
            tree.append(("print", _Expression(part[2:-2]).tree))
        elif part.startswith("{%"):
            word, _, rest = part[2:-2].strip().partition(" ")
            if word in ends:
                return tree, part[2:-2].strip()
            if word == "for" and (found := re.fullmatch(r"(\w+) in (.+)", rest.strip(), re.S)):
                tree.append(("for", found[1], _Expression(found[2]).tree, _block(parts, ("endfor",))[0]))
            elif word == "if":
                tree.append(_condition(parts, rest))
            elif word == "generation":
                tree.append(("generation", _block(parts, ("endgeneration",))[0]))
            else:
                raise TemplateError(f"unexpected tag {part!r}")
        elif part:
            tree.append(("text", part))
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return tree, ""


def _condition(parts: list[str], test: str) -> tuple:
    yes, end = _block(parts, ("elif", "else", "endif"))
    if end.startswith("elif"):
        return ("if", _Expression(test).tree, yes, [_condition(parts, end[4:])])
    return ("if", _Expression(test).tree, yes, _block(parts, ("endif",))[0] if end == "else" else [])


def fold(tree: tuple) -> tuple:
    """An expression with all parts computed that do not depend on the conversation."""
    if tree[0] in ("constant", "name"):
        return tree
    folded = (tree[0], *(fold(x) if isinstance(x, tuple) else x for x in tree[1:]))
    if all(x[0] == "constant" for x in folded[1:] if isinstance(x, tuple)):
        return ("constant", _closure(folded)({}))
    return folded


def fold_blocks(blocks: list[tuple]) -> list[tuple]:
    """Blocks with constant text joined and decided conditions replaced by what they choose."""
    out: list[tuple] = []
    for kind, *parts in blocks:
        if kind == "print" and (value := fold(parts[0]))[0] == "constant":
            new = [("text", str(value[1]))]
        elif kind == "print":
            new = [("print", value)]
        elif kind == "if":
            test, yes, no = fold(parts[0]), fold_blocks(parts[1]), fold_blocks(parts[2])
            new = [("if", test, yes, no)] if test[0] != "constant" else yes if test[1] else no
        elif kind == "for":
            new = [("for", parts[0], fold(parts[1]), fold_blocks(parts[2]))]
        elif kind == "generation":
            new = [("generation", fold_blocks(parts[0]))]
        else:
            new = [(kind, *parts)]
        for block in new:
            if block[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + block[1])
            else:
                out.append(block)
    return out


def _entry(holder: object, name: object) -> object:
    if not isinstance(holder, dict) or name not in holder:
        raise TemplateError(f"no entry {name!r}")
    return holder[name]


def _closure(tree: tuple) -> Callable[[dict], object]:
    """A function from the names in scope to the value of an expression."""
    kind, *parts = tree
    if kind == "constant":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: _entry(scope, parts[0])
    one = _closure(parts[0])
    if kind == "not":
        return lambda scope: not one(scope)
    if kind == "filter":
        change = FILTERS[parts[1]]
        return lambda scope: change(str(one(scope)))
    two = _closure(parts[1])
    return {
        "entry": lambda scope: _entry(one(scope), two(scope)),
        "or": lambda scope: one(scope) or two(scope),
        "and": lambda scope: one(scope) and two(scope),
        "==": lambda scope: one(scope) == two(scope),
        "!=": lambda scope: one(scope) != two(scope),
        "+": lambda scope: str(one(scope)) + str(two(scope)),
    }[kind]


def _renderer(blocks: list[tuple]) -> Render:
    steps = [_step(block) for block in blocks]

    def render(scope: dict, learned: bool) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope, learned)

    return render


def _step(block: tuple) -> Render:
    kind, *parts = block
    if kind == "text":
        return lambda scope, learned: iter([(parts[0], learned)])
    if kind == "generation":
        inside = _renderer(parts[0])
        return lambda scope, learned: inside(scope, True)
    if kind == "print":
        value = _closure(parts[0])
        return lambda scope, learned: iter([(str(value(scope)), learned)])
    if kind == "if":
        test, yes, no = _closure(parts[0]), _renderer(parts[1]), _renderer(parts[2])
        return lambda scope, learned: (yes if test(scope) else no)(scope, learned)
    name, values, body = parts[0], _closure(parts[1]), _renderer(parts[2])

    def repeat(scope: dict, learned: bool) -> Iterator[Piece]:
        for i, value in enumerate(values(scope)):
            yield from body(scope | {name: value, "loop": {"index": i + 1, "first": i == 0}}, learned)

    return repeat


def compile_template(template: str) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from messages (``role`` and ``text``) to pieces of formatted text.

    A piece that is true in its second place lies in a generation block. ``messages`` may be
    an iterator if the template goes through it once.
    """
    render = _renderer(fold_blocks(parse(template)))
    return lambda messages: render({"messages": messages}, False)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 200) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(some, schema)


FORMATTED = pa.schema(
    [("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
)


def format_conversations(turns: DataFrame, template: str = CHAT) -> DataFrame:
    """``conv_id``, ``part``, ``text`` and ``loss`` of each formatted conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns of the same number
    follow in order of role and text, and null roles and texts are empty. Rows without a
    ``conv_id`` make up one conversation. ``loss`` lists the ranges of characters that lie in
    generation blocks. Long conversations go on in further parts, cut between pieces.
    """
    columns = ["conv_id", "turn", "role", "text"]

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        render = compile_template(template)
        for conv, messages in groupby(_rows(batches), lambda row: row["conv_id"]):
            part, texts, loss, size = 0, [], [], 0
            for text, learned in render(messages):
                if size >= PART_CHARS:
                    yield {"conv_id": conv, "part": part, "text": "".join(texts), "loss": loss}
                    part, texts, loss, size = part + 1, [], [], 0
                if learned:
                    loss.append({"start": size, "end": size + len(text)})
                texts.append(text)
                size += len(text)
            yield {"conv_id": conv, "part": part, "text": "".join(texts), "loss": loss}

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions(*columns)
        .mapInArrow(lambda batches: _batches(formatted(batches), FORMATTED), "conv_id long, part long, text string, loss array<struct<start: int, end: int>>")
    )


def read_turns(texts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the ``CHAT`` template has formatted, from consecutive parts."""
    left = ""
    for text in texts:
        *turns, left = (left + text).split(END)
        for turn in turns:
            role, body = turn.removeprefix(TURN).split(BODY)
            yield unescape(role), unescape(body)


AUDIT = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def audit_formatted(formatted: DataFrame) -> DataFrame:
    """Reads conversations of the ``CHAT`` template back, to compare them with their source.

    Returns for each conversation the number of turns and a digest of role, newline, text and
    newline of each, the characters under the loss mask with their digest (both unescaped),
    and the length of the formatted text.
    """

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv, parts in groupby(_rows(batches), lambda row: row["conv_id"]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0

            def texts() -> Iterator[str]:
                nonlocal loss_chars, chars
                for part in parts:
                    text = part["text"]
                    chars += len(text)
                    for span in part["loss"]:
                        learned = unescape(text[span["start"] : span["end"]])
                        loss_chars += len(learned)
                        loss.update(learned.encode())
                    yield text

            for role, body in read_turns(texts()):
                n_turns += 1
                turns.update(f"{role}\n{body}\n".encode())
            yield dict(zip(AUDIT.names, (conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)))

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(lambda batches: _batches(audited(batches), AUDIT), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )
