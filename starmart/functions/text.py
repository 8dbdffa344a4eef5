"""Text helpers: recoding, splitting and identifier formatting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace the listed values and pass every other value through."""
    expr = None
    for old, new in mapping.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(old), F.lit(new))
    return c if expr is None else expr.otherwise(c)


def split_once(c: Column, sep: str, index: int) -> Column:
    """Part ``index`` (0 or 1) of ``c`` split at the first ``sep`` only; NULL when absent."""
    return F.get(F.split(c, sep, 2), index)


def id_to_text(c: Column) -> Column:
    """A float-encoded identifier as plain decimal digits (10000001.0 gives '10000001')."""
    return c.try_cast("double").try_cast("decimal(38,0)").try_cast("string")


def is_nonempty(c: Column) -> Column:
    """True when ``c`` is neither NULL nor the empty string."""
    return c.isNotNull() & (c != F.lit(""))


def user_id(c: Column) -> Column:
    """The log's text user id as an int: digits give the number, empty text NULL."""
    return F.nullif(c, F.lit("")).try_cast("int")
