"""Dense sequence ids over a total order, computed without a single-partition window.

A global ``row_number()`` puts every row in one task. Instead the rows are range
partitioned and sorted on the order, materialised once (range bounds are sampled
and could differ between evaluations), counted per partition, and each row gets
its partition's cumulative offset plus its position inside the partition. The
offsets table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def dense_ids(df: DataFrame, name: str, order: Sequence[Column], start: int = 0,
              partitions: int | None = None) -> DataFrame:
    """Add ``name``: start, start+1, ... in ``order``, without gaps or repeats.

    The materialised copy is a reliable checkpoint in the session's shared
    checkpoint folder, so a lost executor does not lose the numbering.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Rows equal in every order column are interchangeable; their input position
    # breaks the tie, so range bounds can split even a huge group of copies.
    spread = df.withColumn("_input_position", F.monotonically_increasing_id())
    full_order = [*order, F.col("_input_position")]
    ranged = (spread.repartitionByRange(partitions, *full_order) if partitions
              else spread.repartitionByRange(*full_order))
    stored = ranged.sortWithinPartitions(*full_order).drop("_input_position").checkpoint(eager=True)
    placed = stored.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = placed.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.lit(start) + F.col("_offset") + position).cast("long")
    )
    return numbered.select(name, *df.columns)


def next_id(table: DataFrame, name: str) -> int:
    """The id that continues a stored table: its largest ``name`` plus one (0 when empty)."""
    top = table.agg(F.max(name)).first()[0]
    return 0 if top is None else int(top) + 1
