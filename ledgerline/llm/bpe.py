"""BPE encoding and decoding with forced-boundary splitting.

A pair of neighbouring bytes that occurs inside no vocabulary token can never
be merged, so the text may be cut there with certainty.  The fragments
between such cuts are encoded on their own, looked up when they come again,
and concatenated.  For a vocabulary that marks word ends a cut must also be
one the tokenizer's word split makes, so pairs of two letters or two
punctuation marks are never cut.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.words import IS_SPACE, LOWER

CACHE_FRAGMENTS = 300_000
BATCH_FRAGMENTS = 5_000


def forced_cuts(tokens: list[bytes]) -> np.ndarray:
    """``cut[a, b]``: whether a lower-case text may be cut between bytes ``a`` and ``b``.

    ``tokens`` are the vocabulary's texts as bytes.  White space goes with
    what follows it.
    """
    inside = np.zeros((256, 256), bool)
    for token in tokens:
        codes = np.frombuffer(token, np.uint8)
        inside[codes[:-1], codes[1:]] = True
    code = np.arange(256)
    digit = (code >= 48) & (code <= 57)
    letter = (code >= 97) & (code <= 122)
    mark = (code < 128) & ~digit & ~letter & ~IS_SPACE
    splits = (digit[:, None] | digit[None, :] | (letter[:, None] & mark[None, :])
              | (mark[:, None] & letter[None, :]) | IS_SPACE[None, :])
    return splits & ~inside & ~IS_SPACE[:, None]


class FragmentTokenizer:
    """Encodes and decodes as the ``tokenizers`` library does with a word-end BPE file."""

    SEPARATOR = "0"  # a digit is always a fragment and a token of its own

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = self.tokenizer.model.end_of_word_suffix or ""
        # Tokens are spelt with one printable character per byte.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spelt = {chr(b): b for b in printable}
        spelt |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
        self.cut = forced_cuts([bytes(spelt[c] for c in token.removesuffix(suffix))
                                for token in vocabulary if token.encode() not in self.special])
        self.token = np.empty(max(vocabulary.values()) + 1, object)
        for token, i in vocabulary.items():
            self.token[i] = token
        self.separator = self._ids(self.SEPARATOR)[0]
        self.known: dict[bytes, tuple[bytes, bytes]] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _entry(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        return ids.tobytes(), "".join([f"{t} " for t in self.token[ids]]).encode()

    def _learn(self, fragments: set[bytes]) -> None:
        if len(self.known) > CACHE_FRAGMENTS:
            self.known.clear()
        new = [f for f in fragments if f not in self.known]
        zero = self.SEPARATOR.encode()
        for f in new:
            if zero in f:
                self.known[f] = self._entry(self._ids(f.decode()))
        new = [f for f in new if zero not in f]
        for i in range(0, len(new), BATCH_FRAGMENTS):
            some = new[i:i + BATCH_FRAGMENTS]
            ids = self._ids((b" %s " % zero).join(some).decode())
            cuts = np.flatnonzero(ids == self.separator)
            self.known.update(zip(some, map(self._entry, (
                ids[a:b] for a, b in zip([0, *(cuts + 1)], [*cuts, len(ids)])))))

    def fragments(self, text: bytes) -> list[bytes]:
        codes = np.frombuffer(text.translate(LOWER), np.uint8)
        at = (np.flatnonzero(self.cut[codes[:-1], codes[1:]]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *at], [*at, len(text)])]

    def encode(self, texts: list[bytes | None]) -> list[tuple[bytes, bytes]]:
        """Per text: its ids as little-endian unsigned 32-bit integers, and their decoded text."""
        split = [None if any(s in (t or b"") for s in self.special) else self.fragments(t or b"")
                 for t in texts]
        self._learn({f for fragments in split if fragments for f in fragments})
        out = []
        for text, fragments in zip(texts, split):
            if fragments is None:
                found = [self._entry(self._ids(text.decode()))]
            else:
                found = [self.known[f] for f in fragments]
            out.append((b"".join([ids for ids, _ in found]), b"".join([t for _, t in found])[:-1]))
        return out


@lru_cache(maxsize=2)
def fragment_tokenizer(path: str) -> FragmentTokenizer:
    """One tokenizer, with its cache, per file and Python worker."""
    return FragmentTokenizer(path)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, token_ids, decoded``: every whole text encoded, and its ids decoded again.

    ``token_ids`` is binary, little-endian unsigned 32-bit integers.  Results
    equal the library's ``encode(text, add_special_tokens=False)`` and
    ``decode(ids, skip_special_tokens=False)``.  A null text counts as empty
    and has no ids.  Rows are independent: ids may be null or repeat, and
    other columns are not read.  ``tokenizer_file`` must exist on every node.
    """
    schema = pa.schema([("id", pa.int64()), ("token_ids", pa.binary()), ("decoded", pa.string())])

    def run(batches):
        tokenizer = fragment_tokenizer(tokenizer_file)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                coded = tokenizer.encode(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([ids for ids, _ in coded], pa.binary()),
                     pa.array([text for _, text in coded], pa.binary()).cast(pa.string())], schema=schema)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("body"))
    return rows.mapInArrow(run, "id long, token_ids binary, decoded string").withColumnRenamed("id", id_col)
