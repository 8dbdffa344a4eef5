"""Aggregations and reshaping.

Grouped work uses partial (map-side) aggregation wherever Spark offers it, so a
key that holds a large share of the rows is reduced inside each map task before
the shuffle instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first by ``order``.

    Planned as a ranking window with a group limit, whose partial stage keeps one
    row per key in each map task before the shuffle. Give a total ``order`` (add
    value columns as tie-breakers) when the survivor must be deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def key_summary(df: DataFrame, key: str) -> DataFrame:
    """Rows, filled rows, exact distinct count, smallest and largest value of ``key``."""
    c = F.col(key)
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(c).alias("filled"),
        F.count_distinct(c).alias("distinct_codes"),
        F.min(c).alias("min_code"),
        F.max(c).alias("max_code"),
    )


def pivot_mean(df: DataFrame, index: Sequence[str], column: str, value: str,
               values: Mapping[str, str]) -> DataFrame:
    """Long to wide: one row per ``index``, one column per listed value (renamed by
    ``values``), repeated cells averaged and absent cells NULL.

    The value list is given, so Spark plans one aggregation without first
    scanning for the distinct values.
    """
    wide = df.groupBy(*index).pivot(column, list(values)).agg(F.avg(F.col(value).try_cast("double")))
    return wide.select(*index, *[F.col(f"`{src}`").alias(dst) for src, dst in values.items()])


def pivot_complete(df: DataFrame, index: Sequence[str], column: str, value: Column,
                   values: Mapping[str, str]) -> DataFrame:
    """Pivot with one aggregate per cell and keep only keys that have every column."""
    wide = df.groupBy(*index).pivot(column, list(values)).agg(value)
    out = wide.select(*index, *[F.col(f"`{src}`").alias(dst) for src, dst in values.items()])
    return out.dropna("any", subset=list(values.values()))


def count_changes(df: DataFrame, key: str, order: Sequence[str], value: str,
                  bucket: Column) -> DataFrame:
    """Per ``key``: how often ``value`` differs between consecutive rows in ``order``,
    with the first and last value.

    ``bucket`` must be non-decreasing along ``order`` (for example a time slice
    of the first order column). Rows are compared within each (key, bucket)
    slice by a window, and slice boundaries are compared afterwards on one row
    per slice, so a key holding a large share of the rows is spread over many
    tasks instead of sorted in one.
    """
    sliced = df.select(F.col(key).alias("_k"), bucket.alias("_b"), *order, F.col(value).alias("_v"))
    w = Window.partitionBy("_k", "_b").orderBy(*order)
    marked = sliced.withColumn("_prev", F.lag("_v").over(w)).withColumn(
        "_first_in_slice", F.row_number().over(w) == 1
    )
    per_slice = marked.groupBy("_k", "_b").agg(
        F.count_if(~F.col("_first_in_slice") & ~F.col("_v").eqNullSafe(F.col("_prev"))).alias("_inner"),
        F.min(F.struct(*[F.col(o) for o in order], F.col("_v"))).getField("_v").alias("_head"),
        F.max(F.struct(*[F.col(o) for o in order], F.col("_v"))).getField("_v").alias("_tail"),
    )
    w2 = Window.partitionBy("_k").orderBy("_b")
    edges = per_slice.withColumn("_before", F.lag("_tail").over(w2)).withColumn(
        "_edge", F.when(F.row_number().over(w2) > 1, ~F.col("_head").eqNullSafe(F.col("_before"))).otherwise(False)
    )
    return edges.groupBy(F.col("_k").alias(key)).agg(
        (F.sum("_inner") + F.count_if("_edge")).alias("changes"),
        F.min(F.struct("_b", "_head")).getField("_head").alias("first_value"),
        F.max(F.struct("_b", "_tail")).getField("_tail").alias("last_value"),
    )
