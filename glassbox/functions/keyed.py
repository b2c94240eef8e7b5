"""Keyed randomness: reproducible draws that depend only on a seed, a purpose
and a row's key.

A draw is ``h``, the first 13 hex digits (52 bits) of
``md5('<seed>:<purpose>[:<more>]:<key>')`` read as an integer. Because it is a
pure function of the row, every split, fold, permutation and noise column is
the same under any partitioning, executor loss or rerun, and needs no
sequential generator on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 52
TWO_POW_52 = float(2**HASH_BITS)


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value))


def keyed_text(key: str | Column, *parts) -> Column:
    """``'<part1>:<part2>:...:<key>'`` with the key in decimal."""
    pieces: list[Column] = []
    for part in parts:
        pieces.append(_as_column(part).cast("string"))
        pieces.append(F.lit(":"))
    key_col = F.col(key) if isinstance(key, str) else key
    pieces.append(key_col.cast("string"))
    return F.concat(*pieces)


def keyed_hash(key: str | Column, *parts) -> Column:
    """52-bit integer hash of ``'<parts>:<key>'`` (first 13 hex digits of md5)."""
    return F.conv(F.substring(F.md5(keyed_text(key, *parts)), 1, 13), 16, 10).cast("bigint")


def keyed_uniform(key: str | Column, *parts) -> Column:
    """Uniform draw in (0, 1): ``(h + 0.5) / 2**52``."""
    return (keyed_hash(key, *parts).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def keyed_normal(key: str | Column, *parts) -> Column:
    """Standard normal draw by Box-Muller from two independent keyed uniforms."""
    u1 = keyed_uniform(key, *parts, "u1")
    u2 = keyed_uniform(key, *parts, "u2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def keyed_category(key: str | Column, levels: int, *parts) -> Column:
    """Uniform integer in ``0 .. levels-1``."""
    return F.floor(keyed_uniform(key, *parts) * F.lit(levels)).cast("int")


def hash_bucket(h: Column, bits: int) -> Column:
    """The top ``bits`` bits of a 52-bit keyed hash; monotone in ``h``."""
    return F.shiftright(h, HASH_BITS - bits)
