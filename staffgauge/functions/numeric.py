"""Exact decimal arithmetic for rounded measures.

Rounded values feed ranks and equality joins, so one last digit can change who
is recommended.  All rounding is therefore done on decimals, half away from
zero, and values become doubles only at the output.  A double that holds a value
rounded to ``k`` places converts back to the same decimal with ``dec(x, k)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def dec(c: Column | str, scale: int, precision: int = 22) -> Column:
    """Cast to ``decimal(precision, scale)``."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(DecimalType(precision, scale))


def ratio_round(num: Column, den: Column, places: int, safe: bool = False) -> Column:
    """``round(num / den, places)`` computed on decimals.

    Both operands are narrowed to ``decimal(22, 2)`` first so the quotient keeps
    at least 16 fractional digits before the final rounding.  With ``safe`` a
    zero or null divisor gives null instead of an error.
    """
    n = num.cast(DecimalType(22, 2))
    d = den.cast(DecimalType(22, 2))
    q = F.try_divide(n, d) if safe else n / d
    return F.round(q, places)


def share_square(num: Column, den: Column, integer: bool = False) -> Column:
    """Squared percentage share ``(round(num / den, 5) * 100) ** 2`` as an exact decimal.

    With ``integer`` the quotient of two counts is first truncated to a whole
    number, as integer division does, so the term is 0 or 10000.
    """
    if integer:
        whole = F.floor(num.cast(DecimalType(20, 0)) / den.cast(DecimalType(20, 0)))
        pct = (whole * 100).cast(DecimalType(12, 3))
    else:
        pct = (ratio_round(num, den, 5) * 100).cast(DecimalType(12, 3))
    return (pct * pct).cast(DecimalType(25, 6))
