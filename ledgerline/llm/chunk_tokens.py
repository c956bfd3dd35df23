"""Fast exact byte-level BPE of whole texts by encoding every distinct part once.

The tokenizer's split pattern always cuts before white space that follows a
visible character, and between ASCII letters, digits and marks (but not after
an apostrophe, which may start a contraction).  Merges never cross a cut.  So
the parts between cuts can be encoded on their own and looked up when they
come again.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Parts whose tokens a Python worker remembers, at about 200 bytes each.
CACHE_PARTS = 1_000_000
_PLAIN = re.compile(r" ?\S+")
_JOINED_PARTS = 5_000

_OTHER, _SPACE, _LETTER, _DIGIT, _MARK, _APOSTROPHE, _WIDE = range(7)


def _kind(byte: int) -> int:
    if byte >= 128:
        return _WIDE
    char = chr(byte)
    if char in " \t\n\v\f\r":
        return _SPACE
    if not 32 < byte < 127:
        return _OTHER
    return _LETTER if char.isalpha() else _DIGIT if char.isdigit() else _APOSTROPHE if char == "'" else _MARK


_KINDS = bytes(map(_kind, range(256)))
_CUTS = {(a, b) for a in (_LETTER, _DIGIT, _MARK) for b in (_LETTER, _DIGIT, _MARK, _APOSTROPHE) if a != b}
_CUTS -= {(_MARK, _APOSTROPHE)}
_CUTS |= {(a, _SPACE) for a in (_LETTER, _DIGIT, _MARK, _APOSTROPHE, _WIDE)}
#: Whether to cut between two bytes, by 8 times the kind of the first plus that of the second.
_IS_CUT = bytes((i >> 3, i & 7) in _CUTS for i in range(256))
#: The last byte but one of every white space character outside ASCII.
_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])


class ChunkTokenizer:
    """Encodes texts to little-endian 32-bit ids with a byte-level BPE tokenizer file."""

    def __init__(self, path: str, cached_parts: int = CACHE_PARTS):
        self.cached_parts = cached_parts
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_break = self._encode(["\n"])[0][0]
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(c.ids, "<u4") for c in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: list[str]) -> None:
        if len(self.known) > self.cached_parts:
            # The words met first are the frequent ones.
            self.known = dict(islice(self.known.items(), self.cached_parts // 2))
        new = [p for p in parts if p not in self.known]
        plain = [p for p in new if _PLAIN.fullmatch(p)]
        for i in range(0, len(plain), _JOINED_PARTS):
            # A line break between two such parts is a token of its own, so one call serves many parts.
            some = plain[i:i + _JOINED_PARTS]
            ids = self._encode(["\n".join(some)])[0]
            breaks = np.flatnonzero(ids == self.line_break)
            data = ids.tobytes()
            self.known.update((p, data[a:b]) for p, a, b in zip(
                some, [0, *(4 * breaks + 4).tolist()], [*(4 * breaks).tolist(), len(data)]))
        rest = [p for p in new if p not in self.known]
        self.known.update((p, c.tobytes()) for p, c in zip(rest, self._encode(rest)))

    def _starts(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        """Where the parts of the texts between ``bounds`` start, and the end of the last."""
        kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
        starts = np.zeros(len(data) + 1, bool)
        starts[1:-1] = np.frombuffer((8 * kinds[:-1] + kinds[1:]).tobytes().translate(_IS_CUT), bool)
        codes = np.frombuffer(data, np.uint8)
        wide = np.flatnonzero(starts[1:-1] & (kinds[:-1] == _WIDE)) + 1
        starts[wide[_WIDE_SPACE[codes[wide - 2]]]] = False
        for token in self.added:
            at = data.find(token)
            while at >= 0:
                starts[at + 1:at + len(token)] = False
                at = data.find(token, at + 1)
        starts[bounds] = True
        return np.flatnonzero(starts)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text; null counts as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if bounds[0] == bounds[-1]:
            return [b""] * len(texts)
        data = texts.buffers()[2][int(bounds[0]):int(bounds[-1])].to_pybytes()
        bounds = bounds - bounds[0]
        starts = self._starts(data, bounds)
        parts = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        found = pa.array(map(self.known.__getitem__, distinct), pa.large_binary()).take(parts.indices)
        ends = np.frombuffer(found.buffers()[1], np.int64)[np.searchsorted(starts, bounds)].tolist()
        ids = found.buffers()[2].to_pybytes()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def chunk_tokenizer(path: str) -> ChunkTokenizer:
    """One tokenizer, with its cache, per file and Python worker."""
    return ChunkTokenizer(path)
