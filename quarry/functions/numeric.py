"""Number functions: remainder with the dividend's sign, overflow-free
absolute value and rounding casts to decimal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def math_modulo(a, n: int) -> Column:
    """Remainder of a / n with the sign of the dividend (-10 mod 7 is -3)."""
    return _col(a) % F.lit(n)


def math_abs(x, widen: bool = False) -> Column:
    """Absolute value. ``widen=True`` casts an integer to 64 bits first, so the
    smallest 32-bit value does not overflow."""
    c = _col(x)
    return F.abs(c.cast("long") if widen else c)


def cast_decimal(x, precision: int = 18, scale: int = 2) -> Column:
    """Convert to decimal(precision, scale), rounding halves away from zero."""
    return _col(x).cast(T.DecimalType(precision, scale))
