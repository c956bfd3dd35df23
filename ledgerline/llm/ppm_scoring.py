"""Language-model scores of documents by prediction by partial matching.

The text that is scored is its sequence of words, A-Z lower-cased, with one
space between words and an end mark.  Beside the model's score stands that
of a word-frequency baseline with add-one smoothing over the same tokens.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_model import END, CodeValues, code_logs, common_sums, count_codes
from ledgerline.llm.words import LOWER
from ledgerline.llm.work import Workspace

#: Words counted in each task before their counts go on to Spark.
TASK_WORDS = 1 << 19
#: Words holding one part in this many of all tokens are looked up in memory, so no more than that.
COMMON_SHARE = 1 << 18


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a text, and its end."""
    return [*(text or b"").translate(LOWER).split(), END]


def _bodies(texts: list[bytes | None]) -> list[bytes]:
    return [b" ".join((t or b"").translate(LOWER).split()) for t in texts]


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, count)`` over a one-column table of binary texts, ends included."""
    schema = pa.schema([("word", pa.binary()), ("count", pa.int64())])

    def out(counts):
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], schema=schema)

    def run(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(tokens(text))
                if len(counts) > TASK_WORDS:
                    yield out(counts)
                    counts = Counter()
        yield out(counts)

    return texts.mapInArrow(run, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row, the log10 probability of its whole text under a model of the rows not ``held_out``.

    Returns ``id_col, held_out, n_tokens, n_known, train_tokens, base_score,
    score, bits_per_byte``.  ``n_known`` counts tokens (words and the end)
    that the training rows hold, ``train_tokens`` all tokens of those.  A null
    text counts as empty.  Ids may be null or repeat; a null ``held_out``
    counts as false.  Other columns are not read.  With no training rows
    every byte is equally likely, and an empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "ppm-scoring")
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).cast("binary").alias("body"))
    training = rows.where("NOT held_out").select("body")
    codes = work.save(count_codes(rows.select("body", F.col("held_out").cast("int").alias("kind")), _bodies), "codes")
    values = CodeValues(work.save(code_logs(codes), "logs"))
    common_codes = values.common
    vocabulary = work.save(word_counts(training), "vocabulary")
    total, size = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    least = total / COMMON_SHARE
    common = spark.sparkContext.broadcast({
        bytes(r["word"]): math.log10(r["count"] + 1) for r in vocabulary.where(F.col("count") >= least).collect()})
    schema = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("held_out", pa.bool_()),
                        ("n_tokens", pa.int64()), ("n_common", pa.int64()), ("common_logs", pa.float64()),
                        ("n_bytes", pa.int64()), ("score", pa.float64()), ("rare", pa.list_(pa.binary())),
                        ("codes", pa.list_(pa.int64()))])

    def run(batches):
        row, known = TaskContext.get().partitionId() << 40, common.value
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                split = [tokens(t) for t in batch.column(2).to_pylist()]
                bodies = [b" ".join(words[:-1]) for words in split]
                found = [list(map(known.get, words)) for words in split]
                rare = [[w for w, log in zip(words, logs) if log is None] for words, logs in zip(split, found)]
                logs = [math.fsum(filter(None, logs)) for logs in found]
                sizes = list(map(len, split))
                score, codes = common_sums(common_codes.value, bodies)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + len(split)), pa.int64()), batch.column(0), batch.column(1),
                     pa.array(sizes, pa.int64()), pa.array([n - len(r) for n, r in zip(sizes, rare)], pa.int64()),
                     pa.array(logs, pa.float64()), pa.array([len(b) + 1 for b in bodies], pa.int64()),
                     pa.array(score), pa.array(rare, schema[8].type), codes], schema=schema)
                row += len(split)

    scored = work.save(rows.select("id", "held_out", "body").mapInArrow(
        run, "row long, id long, held_out boolean, n_tokens long, n_common long, common_logs double, "
             "n_bytes long, score double, rare array<binary>, codes array<long>"), "scored")
    rest = (scored.select("row", F.explode("rare").alias("word"))
            .join(vocabulary.where(F.col("count") < least), "word")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rare_logs")))
    unseen = math.log10(total + size + 1)
    score = F.col("score") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("rare", "codes").join(rest, "row", "left").join(values.rest(scored), "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * unseen).alias("base_score"),
        score.alias("score"), (-score / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"))
