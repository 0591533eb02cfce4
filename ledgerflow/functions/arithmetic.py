"""Exact decimal ratios.

Rounding a double gives wrong answers at the half-way points (23/80 as a
percentage is 28.75, which a double stores just below and rounds to 28.7),
and Spark's decimal ``avg`` rounds to six places first.  Percentages and
means are therefore computed from integer numerators and denominators with
an exact half-away-from-zero integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_ratio(num: Column | str, den: Column | str, scale: int,
                multiplier: int = 1, num_scale: int = 0, den_scale: int = 0) -> Column:
    """``num / den * multiplier`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` are exact numbers with ``num_scale`` and ``den_scale``
    decimal places (2 for money, 0 for counts); they are scaled to integers,
    divided exactly, and the result is a ``decimal(38, scale)``.  NULL when
    ``den`` is 0 or either side is NULL.
    """
    n = (_c(num) * F.lit(10 ** num_scale)).cast(WIDE)
    d = (_c(den) * F.lit(10 ** den_scale)).cast(WIDE)
    # value = n * multiplier * 10^(scale + den_scale - num_scale) / d
    shift = scale + den_scale - num_scale
    top = n * F.lit(multiplier).cast(WIDE)
    if shift >= 0:
        top = top * F.lit(10 ** shift).cast(WIDE)
        bottom = d
    else:
        bottom = d * F.lit(10 ** (-shift)).cast(WIDE)
    top = top.cast(WIDE)
    bottom = bottom.cast(WIDE)
    # floor((2|top| + |bottom|) / 2|bottom|), as an exact integer division
    a = (F.abs(top) * 2 + F.abs(bottom)).cast(WIDE)
    b = (F.abs(bottom) * 2).cast(WIDE)
    abs_q = ((a - a % b) / b).cast(WIDE)
    negative = (top < 0) != (bottom < 0)
    signed = F.when(negative, -abs_q).otherwise(abs_q).cast(WIDE)
    out_type = f"decimal(38,{scale})"
    value = (signed.cast(out_type) / F.lit(10 ** scale).cast(WIDE)).cast(out_type)
    return F.when(bottom == 0, F.lit(None).cast(out_type)).otherwise(value)


def growth_pct(current: Column | str, previous: Column | str, scale: int = 2,
               money_scale: int = 2) -> Column:
    """``(current - previous) / previous * 100`` rounded; NULL when previous is NULL or 0.

    A negative previous value flips the sign, as the plain formula does.
    """
    cur, prev = _c(current), _c(previous)
    return round_ratio(cur - prev, prev, scale, multiplier=100,
                       num_scale=money_scale, den_scale=money_scale)
