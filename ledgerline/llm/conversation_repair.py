"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation, ending with an assistant turn.  The cheapest
edits that make it so are found by depth-first branch and bound over the
turns in order.  A search node is a turn and what the conversation so far
ends with.  Bounds on what the remaining turns cost at least, from every such
ending, come from one pass backwards; a table of the least cost at which each
node was reached cuts off prefixes that are no better, and the best complete
repair so far cuts off what cannot beat it.
"""

from __future__ import annotations

import hashlib
import pickle
import re
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Turns of one conversation held in memory, in bytes; the rest waits in a temporary file.
HELD_BYTES = 32 << 20

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
          (ASSISTANT, "u"): USER}
#: The role that has to follow each ending, and the ending it leads to.
_WANTED = ("user", "user", "assistant", "user")
_FORCED = (USER, USER, ASSISTANT, USER)
_COMPLETE = (START, ASSISTANT)
_NEVER = float("inf")

_LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")


def _edits(initial: str, fault: int, ending: int) -> Iterator[tuple[str, int, int]]:
    """``(edit, cost, new ending)`` of each way to deal with one turn."""
    yield DELETE, DELETE_COST, ending
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if (ending, initial) in _AFTER:
            yield KEEP, extra, _AFTER[ending, initial]
        yield REROLE, REROLE_COST + extra, _FORCED[ending]


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    """The least costs by ending when turns may be inserted first; two lead back to where they began."""
    once = [min(c, INSERT_COST + costs[_FORCED[e]]) for e, c in enumerate(costs)]
    return tuple(min(c, INSERT_COST + once[_FORCED[e]]) for e, c in enumerate(once))


def suffix_bounds(turns: list[tuple[str, int]]) -> list[tuple[float, ...]]:
    """For every turn and each ending before it, what the turns from there on cost at least."""
    bounds = [_with_inserts([0 if e in _COMPLETE else _NEVER for e in range(4)])]
    for initial, fault in reversed(turns):
        later = bounds[-1]
        bounds.append(_with_inserts(
            [min(cost + later[after] for _, cost, after in _edits(initial, fault, e)) for e in range(4)]))
    return bounds[::-1]


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of ``(role initial, fault)`` turns; of equals the ASCII-least.

    Branches are taken by bound, then by letter.  A node's first visitor at a
    given cost therefore has the least edits of all that reach it at that
    cost, and later ones are cut off.
    """
    bounds = suffix_bounds(turns)
    best: tuple[float, str] = (_NEVER, "")
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        at, ending, cost, depth, edit = stack.pop()
        if cost + bounds[at][ending] > best[0] or reached.get((at, ending), _NEVER) <= cost:
            continue
        reached[at, ending] = cost
        path[depth:] = [edit]
        if at == len(turns) and ending in _COMPLETE:
            best = min(best, (cost, "".join(path)))
            continue
        branches = [(INSERT, INSERT_COST, _FORCED[ending], at)]
        if at < len(turns):
            branches += [(*e, at + 1) for e in _edits(*turns[at], ending)]
        branches.sort(key=lambda b: (b[1] + bounds[b[3]][b[2]], b[0]), reverse=True)
        stack += [(then, after, cost + extra, depth + 1, edit) for edit, extra, after, then in branches]
    return int(best[0]), best[1]


class _Conversation:
    """One conversation's turns as they arrive in order: their faults, and their text in ``spool``."""

    def __init__(self, key, spool):
        self.key, self.spool = key, spool
        spool.seek(0)
        spool.truncate()
        self.turns: list[tuple[str, int]] = []
        self.seen: set[bytes] = set()
        self.faults = [0, 0, 0, 0]
        self.first = self.last = None
        self.numbers = self.illegal = 0

    def add(self, turn, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        final = _LAST_CHARACTER.search(text)
        fault = (BLANK if final is None else DUPLICATE if digest in self.seen
                 else SOUND if final[0] in ".!?" else TRUNCATED)
        self.seen.add(digest)
        self.faults[fault] += 1
        if self.turns and self.turns[-1][0] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.turns.append((role[:1], fault))
        pickle.dump((role, text), self.spool)

    def gaps(self) -> int:
        return self.last - self.first + 1 - self.numbers if self.numbers else 0

    def repaired(self, edits: str) -> Iterator[tuple[str, str, str]]:
        """``(edit, role, text)`` of every turn that the repaired conversation has."""
        self.spool.seek(0)
        ending = START
        for edit in edits:
            role, text = (_WANTED[ending], "") if edit == INSERT else pickle.load(self.spool)
            if edit == DELETE:
                continue
            if edit == REROLE:
                role = _WANTED[ending]
            ending = _AFTER[ending, role[:1]]
            yield edit, role, text


def _conversations(batches) -> Iterator[_Conversation]:
    """The conversations of a partition whose rows ``(id, is_turn, turn, role, text)`` are in order."""
    current = None
    with tempfile.SpooledTemporaryFile(max_size=HELD_BYTES) as spool:
        for batch in batches:
            for key, is_turn, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or key != current.key:
                    if current is not None:
                        yield current
                    current = _Conversation(key, spool)
                if is_turn:
                    current.add(turn, role, text)
        if current is not None:
            yield current


def _ordered(turns: DataFrame, conversations: DataFrame | None, id_col: str) -> DataFrame:
    rows = turns.select(
        F.col(id_col).cast("long").alias("id"), F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    if conversations is not None:
        ids = conversations.select(F.col(id_col).cast("long").alias("id")).distinct()
        rows = rows.unionByName(ids.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    return rows.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of bounded size; the last value of a row is a string."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 100
        if size > 1 << 22:
            yield _batch(held, schema)
            held, size = [], 0
    yield _batch(held, schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """Per conversation: its faults, the cheapest repair and a digest of the repaired turns.

    Reads ``id_col, turn, role, text`` in the order of ``turn``, nulls first
    (turns of the same number: by role, then text); other columns are not
    read.  Returns ``id_col`` and

    * ``gaps``: numbers missing between the least and the greatest turn;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault, which is
      no text but white space, role and text of an earlier turn, or an end other than ``.!?``;
    * ``illegal``: neighbours whose roles may not follow each other;
    * ``cost`` and ``audit``: the repair's cost and its edits in order: Keep, Rerole, Delete, Insert;
    * ``repaired_sha256``: of the repaired ``role:text`` lines.

    A null role or text counts as one space: such a role is never sound, such
    a text is blank.  ``conversations`` lists ids to report on even without
    turns; those have nothing to repair.  Rows without an id are one
    conversation.  An empty table gives an empty result.

    A conversation's rows are sorted by Spark and pass through one task, which
    keeps a few bytes for each turn and text beyond ``HELD_BYTES`` on disk.
    """
    schema = pa.schema([(id_col, pa.int64()), *((c, pa.int64()) for c in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("repaired_sha256", pa.string()),
        ("audit", pa.string())])

    def reports(batches):
        for c in _conversations(batches):
            cost, audit = cheapest_edits(c.turns)
            digest = hashlib.sha256()
            for i, (_, role, text) in enumerate(c.repaired(audit)):
                digest.update(("\n" * (i > 0) + f"{role}:{text}").encode())
            yield (c.key, c.gaps(), c.faults[BLANK], c.faults[DUPLICATE], c.faults[TRUNCATED], c.illegal, cost,
                   digest.hexdigest(), audit)

    return _ordered(turns, conversations, id_col).mapInArrow(
        lambda batches: _batches(reports(batches), schema),
        f"`{id_col}` long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "repaired_sha256 string, audit string")


def repaired_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The repaired conversations: ``id_col, turn`` (from 0), ``edit, role, text``.

    Order, nulls and repeated rows count as in :func:`repair_report`.  A
    conversation of which nothing can stay has no rows.
    """
    schema = pa.schema([(id_col, pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                        ("text", pa.string())])

    def rows(batches):
        for c in _conversations(batches):
            for i, turn in enumerate(c.repaired(cheapest_edits(c.turns)[1])):
                yield c.key, i, *turn

    return _ordered(turns, None, id_col).mapInArrow(
        lambda batches: _batches(rows(batches), schema), f"`{id_col}` long, turn long, edit string, role string, text string")
