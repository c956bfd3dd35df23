"""Deterministic pseudo-random draws keyed by row content.

Spark's ``rand(seed)`` depends on how rows fall into partitions, so a
retried task or a re-run on another cluster could draw differently.  These
draws hash a salt, a seed and key columns with ``xxhash64`` instead: the
same row always gets the same draw, wherever and however often it runs.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_MASK_53 = (1 << 53) - 1


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def hash_draw(salt: str, keys, seed: int = 1) -> Column:
    """A non-negative 63-bit integer drawn from ``keys``."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *_cols(keys))
    return F.when(h < 0, -(h + 1)).otherwise(h)


def int_draw(salt: str, keys, n: int | Column, seed: int = 1) -> Column:
    """An integer in ``0 .. n-1``."""
    modulus = n if isinstance(n, Column) else F.lit(n).cast("long")
    return F.pmod(hash_draw(salt, keys, seed), modulus)


def uniform_draw(salt: str, keys, seed: int = 1) -> Column:
    """A double in ``[0, 1)``."""
    return F.shiftright(hash_draw(salt, keys, seed), 10).bitwiseAND(F.lit(_MASK_53)) / float(1 << 53)
