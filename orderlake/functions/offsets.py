"""Bitmaps of log offsets, stored as 64-bit words with one bit per offset.

Offsets are nearly consecutive, so ``bit_or`` per word reduces the row count up to 64-fold before
the shuffle. Duplicates of a message set the same bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def word_start() -> Column:
    """Return the base offset of the bitmap word containing ``offset_no``."""
    return expr("offset_no - pmod(offset_no, 64)")


def offset_bit() -> Column:
    """Return the bitmask for ``offset_no`` within its word."""
    return expr("shiftleft(1L, int(pmod(offset_no, 64)))")
