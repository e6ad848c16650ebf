"""Reproducible pseudo-random draws as column expressions.

Each row gets one digest, ``md5("<seed>:<id>")``; its 128 bits hold four
independent 32-bit slots, and each random column of the row reads its own
slot. A draw depends only on the seed, the row id and the slot, so the same
parameters give the same rows whatever the partitioning, and any engine with
MD5 can reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = 4


def row_digest(seed: int, row_id: Column) -> Column:
    """Hex MD5 digest of ``<seed>:<row_id>``."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), row_id.cast("string")))


def slot(digest: Column, index: int) -> Column:
    """Unsigned 32-bit value of slot ``index`` (0 to 3) of a row digest, as BIGINT."""
    if not 0 <= index < SLOTS:
        raise ValueError(f"slot must be 0..{SLOTS - 1}, not {index}")
    return F.conv(F.substring(digest, 1 + 8 * index, 8), 16, 10).cast("long")


def uniform_int(digest: Column, index: int, lo: int, hi: int) -> Column:
    """An integer drawn uniformly from ``[lo, hi)`` using slot ``index``."""
    if hi <= lo:
        raise ValueError(f"empty range [{lo}, {hi})")
    return (F.lit(lo) + slot(digest, index) % F.lit(hi - lo)).cast("int")
