"""Integer helpers usable as ordering expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW32 = 0xFFFFFFFF
_SIGN32 = 0x80000000
_SPAN32 = 0x100000000


def low32_signed(c: Column | str) -> Column:
    """The low 32 bits of a 64-bit integer read as a signed 32-bit value.

    This is how a system that narrows longs to ints compares them:
    2147483648 becomes -2147483648 and 4294967301 becomes 5. Built from a
    bit mask and a subtraction, so it cannot overflow (a plain cast to int
    would raise under ANSI mode). Null stays null.
    """
    value = F.col(c) if isinstance(c, str) else c
    low = value.bitwiseAND(F.lit(_LOW32))
    return F.when(low >= _SIGN32, low - F.lit(_SPAN32)).otherwise(low)
