"""Rows on which two large tables disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_differences(left: DataFrame, right: DataFrame, names: tuple[str, str] = ("left", "right"), groups: int = 4096) -> DataFrame:
    """Distinct rows that one table holds more often than the other, with ``side`` and ``surplus`` (how many times more).

    Both tables need the same columns, in any order; NULL equals NULL. Rows are first dealt to ``groups`` by a hash, and
    only row counts and sums of hashes are compared. Whole rows are then shuffled for groups that differ, so
    tables that are nearly equal cost little more than reading them.
    """
    columns = left.columns
    if sorted(columns) != sorted(right.columns):
        raise ValueError(f"the tables have different columns: {sorted(set(columns) ^ set(right.columns))}")
    held = [df.select(F.struct(*columns).alias("row"), F.lit(sign).alias("sign")) for df, sign in ((left, 1), (right, -1))]
    both = reduce(DataFrame.union, held).withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    digest = F.xxhash64(F.lit(1), "row").cast("decimal(20,0)") * F.col("sign")
    # At most one row per group.
    unequal = both.groupBy("group").agg(F.sum("sign").alias("rows"), F.sum(digest).alias("digest")).where("rows <> 0 OR digest <> 0").select("group")
    counted = both.join(F.broadcast(unequal), "group", "left_semi").groupBy("row").agg(F.sum("sign").alias("surplus")).where("surplus <> 0")
    return counted.select("row.*", F.when(F.col("surplus") > 0, names[0]).otherwise(names[1]).alias("side"), F.abs("surplus").alias("surplus"))
