"""Document quality from overlapping heuristic labellers and a hashed linear scorer.

Each labeller looks at one trait of a text and votes good, bad or not at all.
Expectation-maximisation over all documents' vote patterns estimates how
often each labeller gives each vote on good and on bad documents, and so how
likely each document is good.  Those posterior labels train a linear scorer
over hashed word shapes, which judges every document, also those on which
the labellers stay silent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import Words, chunks, mix
from ledgerline.llm.work import (Workspace, broadcast_if_small, returning_memory, temporary_tables, values,
                                 without_rows)

#: Trait, then the shares up to which it is good and from which it is bad.
LABELLERS = (
    ("capital_letters", 0.20, 0.40),
    ("capital_words", 0.15, 0.35),
    ("symbols", 0.01, 0.04),
    ("marked_words", 0.05, 0.15),
    ("exclaimed_words", 0.02, 0.10),
    ("wordless_tokens", 0.03, 0.10),
    ("repeated_triples", 0.05, 0.25),
    ("repeated_neighbours", 0.02, 0.10),
)
MIN_WORDS = 5
HASH_BUCKETS = 1024
TRAINING_DOCS = 8000

_CODE = np.arange(256)
_UPPER = ((_CODE >= 65) & (_CODE <= 90)).astype(np.int32)
_LETTER = (((_CODE | 32) >= 97) & ((_CODE | 32) <= 122) & (_CODE < 128) | (_CODE >= 128)).astype(np.int32)
_DIGIT = ((_CODE >= 48) & (_CODE <= 57)).astype(np.int32)
_SYMBOL = np.isin(_CODE, list(b"#$%&*+<=>@[\\]^_`{|}~")).astype(np.int32)
_BANG = (_CODE == ord("!")).astype(np.int32)


class _Traits:
    """Per-word traits of a run of texts, and their means per text."""

    def __init__(self, texts: list[bytes]):
        words = Words(texts, lower=False)
        self.count = np.diff(words.first)
        self.text = np.repeat(np.arange(len(texts)), self.count)
        if not len(self.text):
            return
        upper, letter, digit, symbol, bang = (
            np.add.reduceat(kind[words.data], words.start) for kind in (_UPPER, _LETTER, _DIGIT, _SYMBOL, _BANG))
        self.size = words.end - words.start
        self.upper, self.letter, self.symbol = upper, letter, symbol
        self.capital = (upper > 1) & (upper * 2 > letter)
        self.exclaimed = bang > 1
        self.wordless = letter + digit == 0
        self.neighbour = np.zeros(len(self.text), bool)
        self.neighbour[1:] = (words.hash[1:] == words.hash[:-1]) & (self.text[1:] == self.text[:-1])
        triple = mix(words.grams(3) + self.text.astype(np.uint64))
        order = np.argsort(triple, kind="stable")
        self.seen = np.zeros(len(self.text), bool)
        self.seen[order[1:]] = triple[order[1:]] == triple[order[:-1]]

    def mean(self, values, per=None) -> np.ndarray:
        total = np.bincount(self.text, values, len(self.count))
        whole = self.count if per is None else np.bincount(self.text, per, len(self.count))
        return total / np.maximum(whole, 1)

    def votes(self) -> np.ndarray:
        """Per text and labeller: 0 silent, 1 good, 2 bad."""
        if not len(self.text):
            return np.zeros((len(self.count), len(LABELLERS)), np.int64)
        shares = (self.mean(self.upper, self.letter), self.mean(self.capital),
                  self.mean(self.symbol, self.size), self.mean(self.symbol > 0),
                  self.mean(self.exclaimed), self.mean(self.wordless), self.mean(self.seen),
                  self.mean(self.neighbour))
        votes = np.stack([np.where(s >= bad, 2, np.where(s <= good, 1, 0))
                          for s, (_, good, bad) in zip(shares, LABELLERS)], 1)
        votes[self.count < MIN_WORDS] = 0
        return votes

    def buckets(self) -> np.ndarray:
        """The hashed shape of every word, which includes whether it repeats."""
        shape = self.capital + 2 * (self.upper > 0)
        for part, size in ((np.minimum(self.symbol, 3), 4), (self.exclaimed, 2), (self.wordless, 2),
                           (self.seen, 2), (self.neighbour, 2),
                           (np.minimum(np.log2(self.size).astype(np.int64), 5), 6)):
            shape = shape * size + part
        return (mix(shape.astype(np.uint64) + np.uint64(1)) % np.uint64(HASH_BUCKETS)).astype(np.int64)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("body"))


def vote_patterns(texts: DataFrame) -> DataFrame:
    """``(id, pattern)``: the labellers' votes on each text as one number in base 3."""
    schema = pa.schema([("id", pa.int64()), ("pattern", pa.int32())])
    place = 3 ** np.arange(len(LABELLERS))

    def run(batches):
        for batch in batches:
            patterns = [_Traits(held).votes() @ place for _, held in chunks(values(batch.column(1)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(patterns or [[]]), pa.int32())], schema=schema)

    return texts.mapInArrow(returning_memory(run), "id long, pattern int")


def label_model(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """The probability that a document is good, by vote pattern, from the patterns' counts."""
    patterns = np.array(sorted(counts), np.int64)
    weight = np.array([counts[p] for p in patterns], float)
    votes = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    bad_votes = (votes == 2).sum(axis=1)
    good = np.where(bad_votes == 0, 0.98, np.where(bad_votes == 1, 0.5, 0.05))
    one_hot = votes[:, :, None] == np.arange(3)
    for _ in range(rounds):
        log_odds = 0.0
        for share, sign in ((good, 1), (1 - good, -1)):
            mass = weight * share
            seen = (mass[:, None, None] * one_hot).sum(axis=0) + 0.1
            rates = np.log(seen / seen.sum(axis=1, keepdims=True))
            log_odds = log_odds + sign * ((one_hot * rates).sum(axis=(1, 2)) + np.log(mass.sum() + 1))
        new = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return dict(zip(patterns.tolist(), good.tolist()))


def _shape_shares(texts: DataFrame) -> DataFrame:
    schema = pa.schema([("id", pa.int64()), ("shares", pa.list_(pa.float64()))])

    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for start, held in chunks(values(batch.column(1))):
                traits = _Traits(held)
                cells = np.zeros((len(held), HASH_BUCKETS))
                if len(traits.text):
                    np.add.at(cells, (traits.text, traits.buckets()), 1)
                    cells /= np.maximum(traits.count, 1)[:, None]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, len(held)), pa.array(list(cells), schema[1].type)], schema=schema)

    return texts.mapInArrow(returning_memory(run), "id long, shares array<double>")


def train_scorer(texts: DataFrame, labels: DataFrame, training_docs: int,
                 work: Workspace) -> tuple[np.ndarray, float]:
    """Bucket weights and intercept, fitted on up to ``training_docs`` documents of each likely label.

    ``labels`` holds ``(id, good)``.  Each document counts as good and as bad
    in proportion to its posterior.
    """
    def some(condition):
        return labels.where(condition).orderBy(F.xxhash64("id"), "id").limit(training_docs)

    chosen = some("good >= 0.5").unionByName(some("good < 0.5")).dropDuplicates(["id"])
    rows = work.save(_shape_shares(texts.join(broadcast_if_small(chosen.select("id"), 2 * training_docs, 40), "id", "left_semi"))
                     .join(chosen, "id"), "training")
    both = (rows.withColumn("features", array_to_vector("shares")).drop("shares")
            .withColumn("side", F.explode(F.array(F.lit(0.0), F.lit(1.0))))
            .withColumn("weight", F.when(F.col("side") == 1, F.col("good")).otherwise(1 - F.col("good")))
            .where("weight > 0.001"))
    mass = {r["side"]: r["mass"] for r in both.groupBy("side").agg(F.sum("weight").alias("mass")).collect()}
    if len(mass) < 2:
        return np.zeros(HASH_BUCKETS), 20.0
    balanced = F.col("weight") / F.when(F.col("side") == 1, mass[1.0]).otherwise(mass[0.0])
    model = LogisticRegression(featuresCol="features", labelCol="side", weightCol="weight",
                               regParam=1e-6, maxIter=100, standardization=False
                               ).fit(both.withColumn("weight", balanced * sum(mass.values())))
    return model.coefficients.toArray(), float(model.intercept)


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    training_docs: int = TRAINING_DOCS, threshold: float = 0.5) -> DataFrame:
    """Per row: ``id_col, score, label_posterior, kept``.

    ``score`` is the linear scorer's probability that the document is good,
    ``label_posterior`` the label model's; a document is kept from
    ``threshold`` on.  A null, empty or blank text has nothing against it: it
    scores 1.
    Without any document that the labellers find bad, all others are kept.
    Ids may be null or repeat; other columns are not read.  The labellers,
    the label model and the scorer see every document; only the scorer's fit
    uses a sample, of up to ``training_docs`` for each label.
    """
    work = Workspace(docs.sparkSession, "quality")
    texts = _texts(docs, id_col, text_col)
    patterns = work.save(vote_patterns(texts), "patterns")
    counts = {r["pattern"]: r["count"] for r in patterns.groupBy("pattern").count().collect()}
    posterior = label_model(counts) if counts else {}
    table = docs.sparkSession.createDataFrame(list(posterior.items()), "pattern int, good double")
    labels = patterns.where("pattern > 0 AND id IS NOT NULL").join(F.broadcast(table), "pattern")
    weights, intercept = train_scorer(texts, labels.select("id", "good"), training_docs, work)
    # The fit weighs both labels alike; the odds among all documents come back in here.
    good, bad = (sum(n * p for p, n in ((side(posterior[k]), n) for k, n in counts.items()))
                 for side in (float, lambda p: 1 - p))
    intercept += float(np.log((good + 1) / (bad + 1)))
    return _scores(texts, weights, intercept, posterior, threshold).withColumnRenamed("id", id_col)


def _scores(texts: DataFrame, weights: np.ndarray, intercept: float, posterior: dict[int, float],
            threshold: float) -> DataFrame:
    schema = pa.schema([("id", pa.int64()), ("score", pa.float64()), ("label_posterior", pa.float64()),
                        ("kept", pa.bool_())])
    place = 3 ** np.arange(len(LABELLERS))

    def run(batches):
        for batch in batches:
            for start, held in chunks(values(batch.column(1))):
                traits = _Traits(held)
                score = np.ones(len(held))
                if len(traits.text):
                    linear = traits.mean(weights[traits.buckets()]) + intercept
                    score = np.where(traits.count > 0, 1 / (1 + np.exp(-np.clip(linear, -50, 50))), 1.0)
                labelled = [posterior.get(p, 0.5) for p in (traits.votes() @ place).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(held)), pa.array(score), pa.array(labelled, pa.float64()),
                     pa.array(score >= threshold)], schema=schema)

    return texts.mapInArrow(returning_memory(run), "id long, score double, label_posterior double, kept boolean")


def keep_good(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows that the scorer rejects.

    Every row is judged by its own text, whatever its id; repeated rows stay or
    go together.  A null, empty or blank text stays; an empty table stays empty.
    """
    work = Workspace(docs.sparkSession, "quality-filter")
    keyed, key = work.with_row_key(docs)
    with temporary_tables():
        rejected = work.save(score_documents(keyed, key, text_col, **options).where("NOT kept").select(key), "rejected")
    return without_rows(keyed, key, rejected)
