"""A byte-context trie for prediction by partial matching, counted by Spark.

A node of the trie is a context of up to ``ORDER`` bytes; its children are
the bytes seen after it.  A child takes its count less one half, as a
share of the node's total; the rest is the escape to the next shorter
context, which spreads it over the bytes that are not children (symbol
exclusion).  Below the root, all byte values are equally likely.

Every context is counted and kept, in a Spark table.  What a byte is worth
depends on itself and the ``ORDER`` bytes before it, which make one code.
Contexts of ``SHORT`` bytes or more are met only by codes that share their
last bytes, so groups of such codes are worked out apart from each other,
with the shorter contexts at hand.  Texts then look up their frequent codes
in memory and join the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import chunks

ORDER = 6
SHORT = 3
#: Codes counted in each task before their counts go on to Spark.
TASK_CODES = 1 << 21
#: Fewer than this many codes, the most used, are looked up in memory.
COMMON_CODES = 1 << 22
#: Groups of codes: at least so many, and so many codes each.
GROUPS, GROUP_CODES = 256, 1 << 18
PAD, END = b"\n" * ORDER, b"\r"  # neither occurs in a word
_SCATTER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64((1 << 64) - 1)


def frame(bodies: list[bytes]) -> bytes:
    """Texts without line breaks, each between its padding and its end mark."""
    return b"".join([PAD + body + END for body in bodies])


def contexts(data: np.ndarray) -> np.ndarray:
    """For every byte, itself and the ``ORDER`` bytes before it as one number."""
    padded = np.concatenate((np.full(ORDER, PAD[0], np.uint64), data.astype(np.uint64)))
    codes = padded[:len(data)].copy()
    for k in range(1, ORDER + 1):
        codes <<= np.uint64(8)
        codes |= padded[k:k + len(data)]
    return codes


class _Lookup:
    """An open-addressing table from codes to numbers, searched for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, _EMPTY)
        self.values = np.zeros(1 << bits, np.float32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == _EMPTY
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & self.mask

    def _slot(self, keys):
        return ((keys * _SCATTER) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(values, found)`` for every key."""
        slot = self._slot(keys)
        held = self.keys[slot]
        found = held == keys
        open_ = np.flatnonzero(~found & (held != _EMPTY))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            held = self.keys[slot[open_]]
            found[open_] = held == keys[open_]
            open_ = open_[(held != keys[open_]) & (held != _EMPTY)]
        return self.values[slot], found


class ByteModel:
    """Log-probabilities (base 10) of bytes after their contexts.

    ``children`` holds, for each length from 1 on, or from the first that
    ``shorter`` lacks, the ascending codes of context and byte together, and
    their counts.
    """

    def __init__(self, children: list[tuple[np.ndarray, np.ndarray]], shorter: ByteModel | None = None):
        self.logs, self.escapes = (list(shorter.logs), list(shorter.escapes)) if shorter else ([], [])
        self.longest = shorter and shorter.longest
        for length, (codes, counts) in enumerate(children, len(self.logs) + 1):
            starts = np.flatnonzero(np.diff(codes >> np.uint64(8), prepend=_EMPTY))
            totals = np.repeat(np.add.reduceat(counts, starts), np.diff(starts, append=len(codes)))
            share = (counts - 0.5) / totals
            if self.longest is None:
                below = np.full(len(codes), 1 / 256)
            else:
                below = self.longest[1][np.searchsorted(self.longest[0], codes & _last(length - 1))]
            if len(codes):
                left = 1 - np.add.reduceat(share, starts)
                spread = np.maximum(1 - np.add.reduceat(below, starts), 1e-9)
                self.escapes.append(_Lookup(codes[starts] >> np.uint64(8), np.log10(left / spread)))
            else:
                self.escapes.append(_Lookup(codes, share))
            self.logs.append(_Lookup(codes, np.log10(share)))
            self.longest = codes, share

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(codes))
        rest = np.arange(len(codes))
        for length in range(len(self.logs), 0, -1):
            some = codes[rest] & _last(length)
            value, found = self.logs[length - 1].find(some)
            out[rest[found]] += value[found]
            rest, some = rest[~found], some[~found]
            if not len(rest):
                return out
            value, found = self.escapes[length - 1].find(some >> np.uint64(8))
            out[rest[found]] += value[found]
        out[rest] -= np.log10(256)
        return out


def _last(length: int) -> np.uint64:
    return np.uint64((1 << 8 * length) - 1)


def _tally(codes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        codes = np.sort(codes)
    else:
        order = np.argsort(codes, kind="stable")  # merges runs that are already sorted
        codes, counts = codes[order], counts[order]
    starts = np.flatnonzero(np.diff(codes, prepend=_EMPTY))
    if counts is None:
        return codes[starts], np.diff(starts, append=len(codes))
    return codes[starts], np.add.reduceat(counts, starts)


def count_codes(texts: DataFrame, bodies: Callable[[list], list[bytes]], models: int = 1) -> DataFrame:
    """``(code, uses, known_0, ...)``: how often a code occurs in all texts, and in those each model learns from.

    ``texts`` has binary texts and the number of the model that learns from
    each, or another number for none.  ``bodies`` turns a list of texts into
    texts without line breaks.
    """
    schema = pa.schema([("kind", pa.int32()), ("code", pa.int64()), ("count", pa.int64())])

    def out(kind, codes, counts):
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(codes), kind), pa.int32()), pa.array(codes.view(np.int64)),
             pa.array(counts, pa.int64())], schema=schema)

    def run(batches):
        held = {}
        for batch in batches:
            kinds = batch.column(1).to_numpy(zero_copy_only=False)
            for kind in np.unique(kinds).tolist():
                some = batch.column(0).take(pa.array(np.flatnonzero(kinds == kind)))
                for _, part in chunks(bodies(some.to_pylist()), 1 << 22):
                    data = np.frombuffer(frame(part), np.uint8)
                    new = _tally(contexts(data)[data != PAD[0]])
                    if kind in held:
                        new = _tally(*(np.concatenate(x) for x in zip(held[kind], new)))
                    held[kind] = new
                    if len(new[0]) > TASK_CODES:
                        yield out(kind, *held.pop(kind))
        for kind, counted in held.items():
            yield out(kind, *counted)

    return (texts.mapInArrow(run, "kind int, code long, count long")
            .groupBy("code").agg(F.sum("count").alias("uses"), *(
                F.sum(F.when(F.col("kind") == k, F.col("count")).otherwise(0)).alias(f"known_{k}")
                for k in range(models))))


def code_logs(codes: DataFrame, signs: Sequence[int] = (1,)) -> DataFrame:
    """``(code, uses, log)`` for a written table of ``count_codes``.

    ``log`` is the sum of the log-probabilities by each model, times its sign.
    """
    known = [f"known_{k}" for k in range(len(signs))]
    ends = codes.groupBy(F.col("code").bitwiseAND(F.lit(int(_last(SHORT)))).alias("code")).agg(
        *(F.sum(name).alias(name) for name in known)).toArrow()
    short = codes.sparkSession.sparkContext.broadcast(
        [_model(ends, name, range(1, SHORT + 1)) for name in known])
    schema = pa.schema([("code", pa.int64()), ("uses", pa.int64()), ("log", pa.float32())])

    def run(group: pa.Table) -> pa.Table:
        asked = group.column("code").to_numpy().astype(np.uint64)
        log = sum(sign * _model(group, name, range(SHORT + 1, ORDER + 2), shorter).log_probability(asked)
                  for sign, name, shorter in zip(signs, known, short.value))
        return pa.Table.from_arrays([group.column("code"), group.column("uses"), pa.array(log, pa.float32())],
                                    schema=schema)

    groups = max(GROUPS, codes.count() // GROUP_CODES)
    context = F.shiftright("code", 8).bitwiseAND(F.lit(int(_last(SHORT))))
    return (codes.groupBy(F.pmod(F.xxhash64(context), F.lit(groups)).alias("group"))
            .applyInArrow(run, "code long, uses long, log float"))


def _model(table: pa.Table, name: str, lengths: range, shorter: ByteModel | None = None) -> ByteModel:
    codes, counts = table.column("code").to_numpy().astype(np.uint64), table.column(name).to_numpy()
    codes, counts = codes[counts > 0], counts[counts > 0]
    return ByteModel([_tally(codes & _last(n), counts) for n in lengths], shorter)


class CodeValues:
    """Sums over texts of what their codes are worth, by a written table ``(code, uses, log)``.

    The table holds every code of the texts.
    """

    def __init__(self, table: DataFrame):
        level, least, held = F.floor(F.log2("uses") * 4), 1 << 10, 0
        for reached, n in sorted(map(tuple, table.groupBy(level).count().collect()), reverse=True):
            held += n
            if held >= COMMON_CODES:
                break
            least = reached
        common = table.where(level >= least).select("code", "log").toArrow()
        self.common = table.sparkSession.sparkContext.broadcast(
            _Lookup(common.column(0).to_numpy().astype(np.uint64), common.column(1).to_numpy()))
        self.others = table.where(level < least).select("code", "log")

    def rest(self, texts: DataFrame) -> DataFrame:
        """``(row, rest)``: the sums over ``codes``, those that ``common_sums`` left, of a table ``(row, codes)``."""
        return (texts.select("row", F.explode("codes").alias("code")).join(self.others, "code")
                .groupBy("row").agg(F.sum(F.col("log").cast("double")).alias("rest")))


def common_sums(common: _Lookup, bodies: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """For each text and its end, the sum over its common codes, and a list of its other codes."""
    sums, counts, others = [np.zeros(0)], [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
    for _, held in chunks(bodies):
        data = np.frombuffer(frame(held), np.uint8)
        real = np.flatnonzero(data != PAD[0])
        codes = contexts(data)[real]
        value, found = common.find(codes)
        text = np.repeat(np.arange(len(held)), [len(b) + 1 for b in held])
        sums.append(np.bincount(text[found], value[found], len(held)))
        counts.append(np.bincount(text[~found], minlength=len(held)))
        others.append(codes[~found])
    return np.concatenate(sums), pa.ListArray.from_arrays(
        pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(others).view(np.int64)))
