"""Vectorised word and shingle hashing over batches of UTF-8 texts.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D),
with A-Z lower-cased.  Words and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
CHUNK_BYTES = 1 << 18

_random = np.random.default_rng(20240601)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[IS_SPACE] = 0
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x9E3779B97F4A7C15
_PLACE = (_random.integers(1, 1 << 63, 64, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    values = np.sort(values)
    keep = np.empty(len(values), bool)
    keep[:1] = True
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


class _Powers:
    """Powers of the hash base and of its inverse mod 2**64, grown to the longest chunk seen."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def chunks(texts: Iterable[bytes | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts of about ``limit`` bytes, each with its first text's index; null is empty."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or b"")
        size += len(held[-1]) + 1
        if size >= limit:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


class Words:
    """The words of a run of texts: hashes, byte bounds in ``data``, and each text's first word."""

    def __init__(self, texts: list[bytes], lower: bool = True):
        joined = b" ".join(texts) + b" "
        self.data = np.frombuffer(joined.translate(LOWER) if lower else joined, np.uint8)
        space = IS_SPACE[self.data]
        edge = np.diff(np.concatenate(([True], space)).astype(np.int8))
        self.start = np.flatnonzero(edge == -1)
        self.end = np.flatnonzero(edge == 1)
        self.text_start = np.concatenate(
            ([0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)))
        self.first = np.searchsorted(self.start, self.text_start)
        up, down = _Powers.of(len(self.data))
        if len(self.start):
            sums = np.add.reduceat(_BYTE[self.data] * up[:len(self.data)], self.start)
            self.hash = mix(sums * down[self.start])
        else:
            self.hash = np.zeros(0, np.uint64)

    def grams(self, width: int) -> np.ndarray:
        """Hash of the ``width`` words from each word on; the last ``width - 1`` of a text run over its end."""
        n = len(self.hash)
        padded = np.concatenate((self.hash, np.zeros(width, np.uint64)))
        out = np.zeros(n, np.uint64)
        for k in range(width):
            out += padded[k:k + n] * _PLACE[k]
        return mix(out)


def shingle_sets(texts: Iterable[bytes | None], width: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``width``-word shingles, as ascending hashes.

    A text with fewer words has its whole word sequence as its only
    shingle; one without words has none.
    """
    for _, held in chunks(texts):
        words = Words(held)
        grams = words.grams(width)
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= width:
                yield distinct(grams[a:b - width + 1])
            elif b > a:
                short = (words.hash[a:b] * _PLACE[:b - a]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
