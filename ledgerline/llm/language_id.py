"""Language identification by a byte convolutional network.

Texts are cut into windows of ``WINDOW`` bytes.  Filters of several widths
respond to every run of that many bytes in a window; each filter's greatest
response goes to a softmax over the languages.  The network is trained in
numpy on a bounded sample of labelled texts and then reads every window of
every text, whose language is the one most likely over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import LOWER, chunks

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Texts of each language that the network is trained on, and the bytes read of each.
TRAINING_TEXTS, TRAINING_BYTES = 500, 4 * WINDOW
UNDETERMINED = "und"

_BLOCK = 256
_SPACE = 32


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in windows, lower-cased and filled up with spaces, and each text's number of windows."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    filled = b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(filled.translate(LOWER), np.uint8).reshape(-1, WINDOW), counts


class Network:
    """Filter weights by width, place, byte and filter, and the softmax layer above them."""

    def __init__(self, languages: list[str], seed: int = 0):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.weights = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights.append(np.zeros(FILTERS * len(WIDTHS), np.float32))
        self.weights.append(random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32))
        self.weights.append(np.zeros(len(languages), np.float32))
        self._pairs = None

    def _strongest(self, bytes_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's greatest response in every window, and where it is."""
        best, at = [], []
        places = bytes_.T.astype(np.intp, order="C")
        for width, kernel in zip(WIDTHS, self.weights):
            end = WINDOW - width + 1
            response = kernel[0].take(places[:end], 0)
            for k in range(1, width):
                response += kernel[k].take(places[k:k + end], 0)
            at.append(response.argmax(axis=0))
            best.append(np.take_along_axis(response, at[-1][None], 0)[0])
        return np.concatenate(best, 1), np.concatenate(at, 1)

    def _softmax(self, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bias, top, top_bias = self.weights[-3:]
        active = np.maximum(best + bias, 0)
        scores = active @ top + top_bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return active, odds / odds.sum(axis=1, keepdims=True)

    def gradients(self, bytes_: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log-loss, by the weights."""
        best, at = self._strongest(bytes_)
        active, error = self._softmax(best)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights[-2].T) * (active > 0)
        out = []
        for i, width in enumerate(WIDTHS):
            part = slice(i * FILTERS, (i + 1) * FILTERS)
            grown = np.zeros_like(self.weights[i])
            for k in range(width):
                seen = np.take_along_axis(bytes_, at[:, part] + k, 1)
                np.add.at(grown[k], (seen, np.arange(FILTERS)[None]), back[:, part])
            out.append(grown)
        return [*out, back.sum(axis=0), active.T @ error, error.sum(axis=0)]

    def train(self, bytes_: np.ndarray, labels: np.ndarray, rounds: int = 8, batch: int = 64,
              rate: float = 0.01, seed: int = 0) -> None:
        """Adam over shuffled batches; the rate falls to nothing over the rounds."""
        random = np.random.default_rng(seed)
        mean = [np.zeros_like(w) for w in self.weights]
        spread = [np.zeros_like(w) for w in self.weights]
        steps, step = rounds * -(-len(labels) // batch), 0
        for _ in range(rounds):
            order = random.permutation(len(labels))
            for first in range(0, len(order), batch):
                chosen = order[first:first + batch]
                step += 1
                for w, g, m, v in zip(self.weights, self.gradients(bytes_[chosen], labels[chosen]), mean, spread):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (1 - (step - 1) / steps) * (m / (1 - 0.9 ** step)) / (
                        np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def probabilities(self, bytes_: np.ndarray) -> np.ndarray:
        """Of every language, by window.

        The responses to all pairs of bytes are worked out once, so a filter
        takes at most two look-ups for each place.
        """
        if self._pairs is None:
            two, three, four = self.weights[:3]
            pair = [(k[a][:, None] + k[a + 1][None]).reshape(-1, FILTERS) for k, a in (
                (two, 0), (three, 0), (four, 0), (four, 2))]
            self._pairs = (*pair, three[2])
        two, three, four, four_end, three_end = self._pairs
        best = np.empty((len(bytes_), FILTERS * len(WIDTHS)), np.float32)
        for first in range(0, len(bytes_), _BLOCK):
            block = bytes_[first:first + _BLOCK].T.astype(np.intp, order="C")
            pairs = block[:-1] * 256 + block[1:]
            responses = (two.take(pairs, 0), three.take(pairs[:-1], 0) + three_end.take(block[2:], 0),
                         four.take(pairs[:-2], 0) + four_end.take(pairs[2:], 0))
            for i, response in enumerate(responses):
                best[first:first + _BLOCK, i * FILTERS:(i + 1) * FILTERS] = response.max(axis=0)
        return self._softmax(best)[1]


def _sample(docs: DataFrame, label: Column, text: Column, texts: int) -> list[tuple[str, bytes]]:
    """Pieces of up to ``texts`` different texts of each language, from any place in them.

    Texts are drawn by their hash.  The languages' counts tell how many hashes
    are enough, so that few more texts than are wanted leave the tasks that
    read them, however many there are.
    """
    drawn = F.xxhash64(text)
    counts = docs.groupBy(label.cast("string").alias("label")).count().where("label IS NOT NULL")
    share = counts.select("label", F.least(F.lit(4.0 * texts) / F.col("count"), F.lit(1.0)).alias("share"))
    start = F.pmod(drawn, F.greatest(F.octet_length(text) - TRAINING_BYTES, F.lit(0)) + 1) + 1
    pieces = docs.select(label.cast("string").alias("label"), drawn.alias("drawn"),
                         F.substring(text, start.cast("int"), F.lit(TRAINING_BYTES)).alias("piece"))
    pieces = (pieces.where("label IS NOT NULL AND length(piece) > 0").join(F.broadcast(share), "label")
              .where(F.pmod("drawn", F.lit(1 << 20)) < F.col("share") * (1 << 20))
              .select("label", "drawn", "piece").distinct())
    place = F.row_number().over(Window.partitionBy("label").orderBy("drawn", "piece"))
    rows = pieces.withColumn("place", place).where(F.col("place") <= texts).select("label", "piece").collect()
    return sorted((r["label"], bytes(r["piece"])) for r in rows)


def train_network(pieces: list[tuple[str, bytes]], seed: int = 0) -> Network | None:
    """A network for the languages of ``(language, text)`` pieces; none without pieces.

    Every piece is read in whole windows and once more as a short text.
    """
    if not pieces:
        return None
    random = np.random.default_rng(seed)
    network = Network(sorted({label for label, _ in pieces}), seed)
    index = {label: i for i, label in enumerate(network.languages)}
    short = []
    for _, piece in pieces:
        size = int(random.integers(4, WINDOW))
        start = int(random.integers(0, max(len(piece) - size, 0) + 1))
        short.append(piece[start:start + size])
    bytes_, counts = windows([piece for _, piece in pieces] + short)
    labels = np.repeat([index[label] for label, _ in pieces] * 2, counts)
    network.train(bytes_, labels, seed=seed)
    return network


def identify_languages(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "lang", training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Per row: ``id_col, lang_pred, score``, the mean probability of that language over the text's windows.

    The network learns from the rows for which ``training`` holds and
    ``label_col`` is not null: pieces of up to ``training_texts`` texts for each
    language.  Predictions read the text alone, and all of it.  A text that
    is null or has no letter is ``und`` with score 0, as is every text when there
    is nothing to learn from.  Ids may be null or repeat; other columns are
    not read; an empty table gives an empty result.
    """
    text = F.col(text_col).cast("string")
    network = train_network(_sample(docs.where(training), F.col(label_col), text.cast("binary"), training_texts))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.when(text.rlike(r"\p{L}"), text.cast("binary")).alias("body"))

    def run(batches) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, held in chunks(batch.column(1).to_pylist()):
                names, scores = [UNDETERMINED] * len(held), np.zeros(len(held))
                bytes_, counts = windows(held)
                read = np.flatnonzero(counts)
                if model is not None and len(read):
                    starts = np.cumsum(counts[read]) - counts[read]
                    sure = np.add.reduceat(model.probabilities(bytes_).astype(float), starts) / counts[read][:, None]
                    for i, k in zip(read.tolist(), sure.argmax(axis=1).tolist()):
                        names[i] = model.languages[k]
                    scores[read] = np.clip(sure.max(axis=1), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(held)), pa.array(names, pa.string()), pa.array(scores)],
                    names=["id", "lang_pred", "score"])

    return rows.mapInArrow(run, f"id {id_type.simpleString()}, lang_pred string, score double").withColumnRenamed(
        "id", id_col)
