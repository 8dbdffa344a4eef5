"""Deterministic keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(session: Column, start_time: Column) -> Column:
    """Lower-case hex MD5 of the decimal session id followed by the start time
    as 'yyyy-MM-dd HH:mm:ss'; NULL when either part is NULL."""
    return F.md5(F.concat(session.cast("string"), F.date_format(start_time, "yyyy-MM-dd HH:mm:ss")))


def row_digest(columns: Sequence[str]) -> list[Column]:
    """128 bits, as the columns ``_digest1`` and ``_digest2``, that are equal for rows equal in ``columns``, NULLs included.

    Rows that differ share them with a chance of one in 2**128 a pair, so they stand for wide rows in a grouping."""
    cells = [F.col(f"`{c}`") for c in columns]
    missing = F.concat(F.lit(""), *[F.when(c.isNull(), "1").otherwise("0") for c in cells])
    return [F.xxhash64(missing, *cells).alias("_digest1"), F.xxhash64(*reversed(cells), missing, F.lit(1)).alias("_digest2")]
