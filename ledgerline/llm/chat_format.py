"""Chat records of many layouts into one template, with a loss mask.

A record is a JSON object.  The hash of its nested field paths is its schema
fingerprint, and that selects the declarative mapping which lists where
roles and texts are found; with fields that no mapping names, the mapping
that reads most of the record is taken.  The canonical turns are written between control
strings; the same strings inside a text are escaped, so that the formatted
text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


class Layout(NamedTuple):
    """Where a record keeps its turns.

    ``turns`` lists ``(role, path)`` for texts at the top level; ``each``
    names ``(list path, role field, text field)`` for a list of turns.
    ``optional`` paths may be missing.  ``roles`` renames roles.
    """

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    each: tuple[str, str, str] | None = None
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"))

    def paths(self) -> set[str]:
        found = {path for _, path in self.turns}
        if self.each:
            items, role, text = self.each
            found |= {f"{items}[].{role}", f"{items}[].{text}"}
        return found


LAYOUTS = (
    Layout("messages", each=("messages", "role", "content")),
    Layout("messages_with_system", turns=(("system", "system"),), each=("messages", "role", "content")),
    Layout("conversations", each=("conversations", "from", "value")),
    Layout("conversations_with_system", turns=(("system", "system"),), each=("conversations", "from", "value")),
    Layout("prompt_completion", turns=(("system", "system"), ("user", "prompt"), ("assistant", "completion")),
           optional=("system",)),
    Layout("prompt_response", turns=(("system", "system"), ("user", "prompt"), ("assistant", "response")),
           optional=("system",)),
    Layout("instruction", turns=(("system", "system"), ("user", "instruction"), ("user", "input"),
                                 ("assistant", "output")), optional=("system", "input")),
)


def field_paths(value, path: str = "") -> Iterator[str]:
    """Paths of all leaves, list items under ``[]``; an empty list or object is a leaf."""
    if isinstance(value, dict) and value:
        for key, inner in value.items():
            yield from field_paths(inner, f"{path}.{key}" if path else key)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    else:
        yield path


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


def layout_index(layouts: Iterable[Layout]) -> dict[str, Layout]:
    """Every fingerprint that a layout covers, optional fields present or not."""
    index = {}
    for layout in layouts:
        for present in product((True, False), repeat=len(layout.optional)):
            missing = {p for p, here in zip(layout.optional, present) if not here}
            index.setdefault(fingerprint(layout.paths() - missing), layout)
    return index


def widest_layout(paths: set[str], layouts: Iterable[Layout]) -> Layout | None:
    """The layout that reads most of ``paths``, among those whose fields are all there and hold plain values."""
    def fits(layout):
        named = layout.paths()
        inner = tuple(path + mark for path in named for mark in ".[")
        plain_turns = layout.each and f"{layout.each[0]}[]" in paths
        return named - set(layout.optional) <= paths and not plain_turns and not any(p.startswith(inner) for p in paths)

    return max(filter(fits, layouts), key=lambda layout: len(layout.paths() & paths), default=None)


def canonical_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """``(role, text)`` per turn; neighbouring top-level texts of one role are joined by a blank line."""
    names, turns = dict(layout.roles), []
    for role, path in layout.turns:
        if path in record:
            text = record[path] or ""
            if turns and turns[-1][0] == role:
                turns[-1] = (role, f"{turns[-1][1]}\n\n{text}" if text else turns[-1][1])
            else:
                turns.append((role, text))
    if layout.each:
        items, role, text = layout.each
        for item in record[items]:
            name = item.get(role) or ""
            turns.append((names.get(name, name), item.get(text) or ""))
    return turns


def escape(text: str) -> str:
    """``text`` without control strings: every ``<`` before backslashes and ``|`` gains a backslash."""
    if "<" not in text:
        return text
    parts = text.split("<")
    return "<".join([parts[0], *("\\" + p if p.lstrip("\\").startswith("|") else p for p in parts[1:])])


def unescape(text: str) -> str:
    parts = text.split("<")
    return "<".join([parts[0], *(p[1:] if p[:1] == "\\" and p.lstrip("\\").startswith("|") else p
                                 for p in parts[1:])])


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and the spans of the texts to learn from."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role).replace(chr(10), '<|n|>')}\n", escape(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        out.append(f"{head}{body}{END}\n")
        at += len(out[-1])
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`write_turns` wrote."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.partition("\n")
        turns.append((unescape(role.replace("<|n|>", "\n")), unescape(text.removesuffix(f"{END}\n"))))
    return turns


def format_records(records: DataFrame, id_col: str, record_col: str,
                   layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Per row: ``id_col, layout, fingerprint, formatted, loss_spans``.

    ``loss_spans`` lists start and end (code points) of every assistant text
    in ``formatted``.  A record that is null, no JSON object or of no known
    layout has a null ``layout`` and ``formatted``, and keeps its fingerprint
    if it has one.  Ids may be null or repeat; other columns are not read.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("id", pa.int64()), ("layout", pa.string()), ("fingerprint", pa.string()),
                        ("formatted", pa.string()), ("loss_spans", spans)])
    index = layout_index(layouts)

    def one(text):
        try:
            record = json.loads(text) if text else None
        except ValueError:
            record = None
        if not isinstance(record, dict):
            return None, None, None, None
        paths = set(field_paths(record))
        key = fingerprint(paths)
        layout = index.get(key) or widest_layout(paths, layouts)
        if layout is None:
            return None, key, None, None
        formatted, found = write_turns(canonical_turns(record, layout))
        return layout.name, key, formatted, [{"start": a, "end": b} for a, b in found]

    def run(batches):
        for batch in batches:
            columns = list(zip(*map(one, batch.column(1).to_pylist()))) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t.type) for c, t in zip(columns, list(schema)[1:]))], schema=schema)

    return (records.select(F.col(id_col).cast("long").alias("id"), F.col(record_col).cast("string").alias("record"))
            .mapInArrow(run, "id long, layout string, fingerprint string, formatted string, "
                             "loss_spans array<struct<start: long, end: long>>")
            .withColumnRenamed("id", id_col))


def conversation_records(turns: DataFrame) -> DataFrame:
    """``(conv_id, record)``: the rows ``conv_id, turn, role, text`` of each conversation as one record.

    Turns are in order of ``turn``, nulls first; equal turns in order of role
    and text.  A null role or text counts as empty.
    """
    message = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", message.alias("message"))))
    return turns.groupBy("conv_id").agg(
        F.to_json(F.struct(F.transform(ordered, lambda t: t["message"]).alias("messages"))).alias("record"))


def read_back(formatted: DataFrame, id_col: str) -> DataFrame:
    """Digests of what the formatted text holds: ``n_turns``, turns, and the text under the loss mask."""
    schema = pa.schema([("id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def one(text, spans):
        if text is None:
            return None, None, None, None, None
        turns = read_turns(text)
        learned = "".join([unescape(text[s["start"]:s["end"]]) for s in spans])
        said = "".join([f"{role}\n{body}\n" for role, body in turns])
        return (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                hashlib.sha256(learned.encode()).hexdigest(), len(text))

    def run(batches):
        for batch in batches:
            columns = list(zip(*map(one, batch.column(1).to_pylist(), batch.column(2).to_pylist()))) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t.type) for c, t in zip(columns, list(schema)[1:]))], schema=schema)

    return formatted.select(F.col(id_col).alias("id"), "formatted", "loss_spans").mapInArrow(
        run, "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ).withColumnRenamed("id", id_col)
