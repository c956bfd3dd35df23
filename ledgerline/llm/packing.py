"""Packing of tokenized documents into sequences by vector best fit.

Every sequence has three capacities: tokens, documents and attention cost
(the sum of squared lengths).  What a piece of a document takes of each
depends on its length alone, so packing is planned on the number of pieces
of each length, a table no longer than a sequence.  A sequence opens with
the longest piece left; then, of the lengths that fit every residual
capacity, the one with the largest weighted dot product of demand and
residual joins it, until none fits.  The same filling is repeated as often
as the counts allow.  Pieces then find their place by their rank among
pieces of their length: each task numbers its own while it cuts them, and
the tasks before it give the offset, so no piece is moved or sorted.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.chunk_tokens import ChunkTokenizer, chunk_tokenizer
from ledgerline.llm.work import Workspace, broadcast_if_small, returning_memory

SEQUENCE_TOKENS = 1024
#: Documents tokenized at once.
BATCH_ROWS = 1_000
#: What a residual token, document and unit of attention cost count for in choosing the next piece.
WEIGHTS = (1.0, 1.0, 1.0)


def document_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str, text_col: str,
                    tokens: int = SEQUENCE_TOKENS, with_ids: bool = False,
                    cached_parts: int | None = None) -> DataFrame:
    """``id, piece, start, length, ids_crc32, task, place`` (and ``ids``): documents cut to sequence length.

    A longer document is cut into whole sequences from its end, so only its
    first piece may be shorter.  ``place`` numbers the pieces of one length
    within a ``task``; write the result before using it twice.
    """
    fields = [("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), ("task", pa.int32()), ("place", pa.int64())] + [("ids", pa.binary())] * with_ids
    schema = pa.schema(fields)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        tokenizer = ChunkTokenizer(tokenizer_file, cached_parts) if cached_parts else chunk_tokenizer(tokenizer_file)
        task, taken = TaskContext.get().partitionId(), [0] * (tokens + 1)
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                rows = []
                for i, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1))):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % tokens + 1, n + 1, tokens)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        part = ids[4 * a:4 * b]
                        rows.append((i, piece, a, b - a, zlib.crc32(part), task, taken[b - a], part)[:len(fields)])
                        taken[b - a] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("body"))
            .mapInArrow(returning_memory(run), "id long, piece int, start long, length long, ids_crc32 long, task int, place long"
                        + ", ids binary" * with_ids))


def plan(counts: dict[int, int], tokens: int = SEQUENCE_TOKENS, documents: int | None = None,
         attention: int | None = None, weights: tuple[float, float, float] = WEIGHTS
         ) -> list[tuple[dict[int, int], int]]:
    """Fillings ``({length: pieces}, sequences)`` that use up ``counts`` pieces of each length."""
    lengths = np.array(sorted(counts), np.int64)
    left = np.array([counts[n] for n in lengths], np.int64)
    capacity = np.array([tokens, documents or tokens, attention or tokens * tokens], float)
    demand = np.stack([lengths, np.ones_like(lengths), lengths * lengths], 1) / capacity
    if (demand > 1).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    value = demand * np.array(weights)
    fillings = []
    while left.any():
        used, free = np.zeros_like(left), np.ones(3)
        pick = int(np.flatnonzero(left)[-1])
        while True:
            used[pick] += 1
            free = free - demand[pick]
            fits = np.flatnonzero((left > used) & (demand <= free + 1e-12).all(axis=1))
            if not len(fits):
                break
            pick = int(fits[np.argmax(value[fits] @ free + 1e-9 * lengths[fits])])
        held = np.flatnonzero(used)
        times = int((left[held] // used[held]).min())
        left -= used * times
        fillings.append(({int(lengths[i]): int(used[i]) for i in held}, times))
    return fillings


def _slots(fillings) -> list[tuple[int, int, int, int, int, int]]:
    """``(length, first rank, end rank, pieces per sequence, first sequence, first offset)``."""
    slots, taken, sequence = [], {}, 0
    for filling, times in fillings:
        offset = 0
        for length, pieces in sorted(filling.items(), reverse=True):
            first = taken.get(length, 0)
            taken[length] = first + pieces * times
            slots.append((length, first, taken[length], pieces, sequence, offset))
            offset += pieces * length
        sequence += times
    return slots


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", tokens: int = SEQUENCE_TOKENS,
                   documents: int | None = None, attention: int | None = None,
                   weights: tuple[float, float, float] = WEIGHTS,
                   with_ids: bool = False, cached_parts: int | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Returns ``id_col, piece, start, length, ids_crc32, sequence_id, offset``
    and, on request, ``ids`` (binary, little-endian unsigned 32-bit).  The
    default tokenizer is ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR
    names; ``end_id`` follows every document.  ``documents`` and
    ``attention`` bound a sequence's pieces and summed squared lengths;
    unset, tokens alone bind.

    A Python worker keeps its tokenizer and the words it has met for later
    tasks; given ``cached_parts``, each task has its own, of so many words,
    which takes less memory and more time.

    A null text counts as empty and still has its end token.  Ids may be null
    or repeat: each row is a document.  Other columns are not read; an empty
    table gives an empty result.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    work = Workspace(docs.sparkSession, "packing")
    pieces = work.save(
        document_pieces(docs, tokenizer_file, end_id, id_col, text_col, tokens, with_ids, cached_parts), "pieces")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = work.save(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "counts")
    totals = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        _slots(plan(totals, tokens, documents, attention, weights)),
        "length long, first long, end long, each long, first_sequence long, first_offset long")
    ranked = (pieces.join(broadcast_if_small(before.drop("n"), before.count(), 60), ["length", "task"])
              .withColumn("rank", F.col("before") + F.col("place")))
    step = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(slots), "length").where("rank >= first AND rank < end")
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
                    (F.col("first_offset") + F.col("length") * (step % F.col("each"))).alias("offset"),
                    *(["ids"] if with_ids else [])))
