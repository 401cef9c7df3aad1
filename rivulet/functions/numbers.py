"""Numeric bounds and angles for exchange values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c, lo, hi, keep_null: bool = False, divisor=None) -> Column:
    """Bound a number to [lo, hi]. Null becomes ``lo`` unless ``keep_null``.

    An explicit ``when`` chain, since ``least``/``greatest`` skip nulls. With ``divisor``
    the bounded value is divided afterwards (tank volumes in litres to cubic metres).
    """
    c = _col(c)
    bounded = (F.when(c.isNull(), F.lit(None) if keep_null else F.lit(lo))
               .when(c < F.lit(lo), F.lit(lo))
               .when(c > F.lit(hi), F.lit(hi))
               .otherwise(c))
    return bounded / F.lit(divisor) if divisor else bounded


def normalize_angle(c, offset: float = 0.0) -> Column:
    """``(c + offset) mod 360`` made non-negative; a result above 359.9 becomes 0."""
    shifted = F.pmod(_col(c).cast("double") + F.lit(float(offset)), F.lit(360.0))
    return F.when(shifted > F.lit(359.9), F.lit(0.0)).otherwise(shifted)
