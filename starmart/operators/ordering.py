"""Sorted domains, previews, top-k reports and set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sorted_domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` in ascending code-point order, NULL last."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_last())


def preview(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order``: a per-partition top-n merged once, never a full sort."""
    return df.orderBy(*order).limit(n)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank 1..k.

    The limit runs first (a per-partition top-k), so the ranking window sees at
    most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; missing columns are NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def key_difference(left: DataFrame, right: DataFrame, lkey: str, rkey: str) -> DataFrame:
    """Keys found on one side only, with the side ('left' or 'right') they are on."""
    lk = left.select(F.col(lkey).alias("key")).where(F.col("key").isNotNull())
    rk = right.select(F.col(rkey).alias("key")).where(F.col("key").isNotNull())
    return lk.subtract(rk).withColumn("side", F.lit("left")).unionByName(
        rk.subtract(lk).withColumn("side", F.lit("right"))
    )


def presence_flags(sets: dict[str, DataFrame]) -> DataFrame:
    """Full outer combination of several one-column key sets (column ``code``), with a
    boolean ``in_<name>`` flag per set."""
    out = None
    for name, keys in sets.items():
        flagged = keys.select(F.col(keys.columns[0]).alias("code")).where(F.col("code").isNotNull()) \
            .distinct().withColumn(f"in_{name}", F.lit(True))
        out = flagged if out is None else out.join(flagged, "code", "full_outer")
    return out.select("code", *[F.coalesce(F.col(f"in_{n}"), F.lit(False)).alias(f"in_{n}") for n in sets])
