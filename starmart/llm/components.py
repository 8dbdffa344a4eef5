"""Connected components of a link table, and even splitting of large groups.

Nothing here gathers links on the driver or in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import work_dir


def components(links: DataFrame) -> DataFrame:
    """Component of every linked item.

    ``links`` has two long columns ``a`` and ``b``. Returns ``item`` and ``root``: items with
    the same root are connected. Each round sends every item to the neighbour (or itself)
    with the least hash and contracts the links, so long chains shrink by a constant
    factor; the hash changes each round. Each round's tables are stored in the shared work
    folder, which cuts the lineage.
    """
    spark = links.sparkSession
    root, step = work_dir(spark, "components"), 0

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}-{step}")
        return spark.read.parquet(f"{root}/{name}-{step}")

    edges = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    items = stored(edges.select(F.explode(F.array("a", "b")).alias("item")).distinct()
                   .select("item", F.col("item").alias("root")), "items")
    while not edges.isEmpty():
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        weight = lambda c: F.struct(F.xxhash64(F.lit(step), c), F.col(c).alias("to"))
        moves = stored(both.groupBy("a").agg(F.min(weight("b")).alias("best"))
                       .select(F.col("a").alias("old"), F.least("best", weight("a"))["to"].alias("new")), "moves")
        items = stored(items.join(moves, items["root"] == moves["old"], "left")
                       .select("item", F.coalesce("new", "root").alias("root")), "items")
        left = moves.select(F.col("old").alias("a"), F.col("new").alias("to_a"))
        right = moves.select(F.col("old").alias("b"), F.col("new").alias("to_b"))
        edges = stored(edges.join(left, "a").join(right, "b").where("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    return items


def split_groups(members: DataFrame, group: list[str], item: str, weight: str, limit: int) -> DataFrame:
    """Divide the pair work of groups heavier than ``limit`` among several tasks.

    A group is cut into parts of about ``limit``; each pair of parts is a task, so any two
    members meet in exactly one task: in (p, p) if they share a part, else in (p, q), p < q.
    Adds ``part``, and ``part_a`` and ``part_b`` that name the task with the group.
    """
    parts = (members.groupBy(*group).agg(F.sum(weight).alias("_weight"))
             .select(*group, F.ceil(F.col("_weight") / limit).cast("int").alias("_parts")))
    placed = members.join(parts, group).withColumn("part", F.pmod(F.xxhash64(item), F.greatest("_parts", F.lit(1))).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.greatest("_parts", F.lit(1)) - 1)).alias("_other")
    return (placed.select("*", other)
            .withColumn("part_a", F.least("part", "_other")).withColumn("part_b", F.greatest("part", "_other"))
            .drop("_parts", "_other"))
