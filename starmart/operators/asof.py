"""As-of join: each row meets the latest state of its key at that moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, states: DataFrame, keys: Sequence[str], time: str, since: str,
               order: Column, name: str = "state", period: str = "day") -> DataFrame:
    """Add ``name`` to ``rows``: the state of their ``keys`` that began last, at or before ``time``.

    ``states`` has the keys, ``since`` and any columns, all of which are in the added struct. Of states that began at the
    same moment the one with the largest ``order`` counts. Rows without an earlier state, or with a NULL key or time, get NULL.

    Rows and states are sorted together within one ``period`` of a key, and the last state of each is carried
    into the later ones. A key with very many rows is thus spread over as many tasks as it has periods.
    """
    keys = list(keys)
    began = states.dropna(subset=[*keys, since]).select(
        *keys, F.col(since).alias("_time"), F.lit(None).cast(rows.schema).alias("_row"),
        F.struct(F.col(since).alias("since"), order.alias("order"), F.struct(*states.columns).alias("state")).alias("_state"))
    asked = rows.select(*keys, F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"),
                        F.lit(None).cast(began.schema["_state"].dataType).alias("_state"))
    both = asked.unionByName(began).withColumn("_period", F.date_trunc(period, "_time"))

    in_period = Window.partitionBy(*keys, "_period").orderBy("_time", F.col("_row").isNotNull(), "_state.order")
    placed = both.withColumn("_last", F.last("_state", ignorenulls=True).over(in_period.rowsBetween(Window.unboundedPreceding, 0)))

    rank = F.struct("_state.since", "_state.order")
    ends = both.groupBy(*keys, "_period").agg(F.max_by("_state", F.when(F.col("_state").isNotNull(), rank)).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_period", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    return (placed.where("_row IS NOT NULL").join(carried.where("_carried IS NOT NULL"), [*keys, "_period"], "left")
            .select("_row.*", F.coalesce("_last.state", "_carried.state").alias(name)))
