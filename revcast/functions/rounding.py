"""Exact decimal rounding, halves away from zero.

Measures are stored as doubles whose decimal text has at most four places.
Averaging or summing the doubles directly makes a result that lies on a
rounding tie (65.05) depend on row order.  These helpers move every value to
an integer number of 1e-4 units, do the arithmetic on integers and round once
at the end, so the result is the same on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 4
UNIT = 10**SCALE


def scaled(c: Column | str) -> Column:
    """A value as a whole number of 1e-4 units (bigint); null and NaN give null."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.try_cast("decimal(18,4)") * F.lit(UNIT)).cast("long")


def _div_floor(num: Column, den: Column) -> Column:
    """Integer division of non-negative bigints, exact."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def rounded_mean(scaled_sum: Column, n: Column, digits: int) -> Column:
    """round(sum / n, digits) for a scaled sum, halves away from zero; null when n = 0."""
    step = F.lit(10 ** (SCALE - digits)).cast("long")
    num = F.abs(scaled_sum) * 2 + step * n
    den = step * n * 2
    units = F.signum(scaled_sum).cast("long") * _div_floor(num, den)
    return F.when(n > 0, units.cast("double") / F.lit(float(10**digits)))


def rounded_sum(scaled_sum: Column, digits: int) -> Column:
    """round(sum, digits) for a scaled sum, halves away from zero; null stays null."""
    step = F.lit(10 ** (SCALE - digits)).cast("long")
    units = F.signum(scaled_sum).cast("long") * _div_floor(F.abs(scaled_sum) * 2 + step, step * 2)
    return units.cast("double") / F.lit(float(10**digits))


def round_half_up(c: Column | str, digits: int) -> Column:
    """round(c, digits) on the decimal value of a double, halves away from zero."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.try_cast("decimal(18,4)"), digits).cast("double")


def rounded_difference(a: Column | str, b: Column | str, digits: int) -> Column:
    """round(a - b, digits) computed in decimal, so 95.0 - 65.05 is not 29.949999."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.round(a.try_cast("decimal(18,4)") - b.try_cast("decimal(18,4)"), digits).cast("double")
