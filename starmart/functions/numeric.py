"""Numeric coercion and rounding.

Two rounding rules appear in the sources: half to even when cleaning (the rule of
NumPy's ``round``, reproduced exactly as ``rint(x * 10**d) / 10**d``) and half away
from zero in SQL, which Spark's ``round`` applies to the decimal value of a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_number(c: Column, kind: str = "double", strict: bool = False) -> Column:
    """Text or number to ``kind``; integers go through double so '2016.0' gives 2016."""
    if kind == "double":
        return c.cast("double") if strict else c.try_cast("double")
    if strict:
        return c.cast("double").cast(kind)
    return c.try_cast("double").try_cast(kind)


def to_int(c: Column) -> Column:
    """Whole-number value as int, dropping any fraction; bad or missing values give NULL."""
    return to_number(c, "int")


def round_half_even(c: Column, digits: int) -> Column:
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_away(c: Column, digits: int) -> Column:
    return F.round(c, digits)


def to_whole_decimal(c: Column, mode: str = "round") -> Column:
    """Scale-0 decimal of ``c``: rounded half away from zero, or truncated."""
    if mode == "round":
        return c.try_cast("decimal(18,0)")
    if mode == "truncate":
        return c.try_cast("bigint").try_cast("decimal(18,0)")
    raise ValueError("mode must be 'round' or 'truncate'")


def exact_mean(c: Column) -> Column:
    """Mean computed on decimal values, so the result does not depend on summation order."""
    return F.avg(c.cast("decimal(38,10)"))


def exact_sum(c: Column) -> Column:
    """Sum computed on decimal values, NULL when every value is NULL."""
    return F.sum(c.cast("decimal(38,10)"))
