"""A layout of the arrivals fact in which lookups by any of several columns skip most files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.ids import dense_ids
from starmart.quality.differences import table_differences


def write_clustered(df: DataFrame, path: str, columns: list[str], splits: int = 4) -> DataFrame:
    """Write ``df`` as ``splits`` ** (number of columns) files of equal size, or one per row if it has fewer rows.

    The rows are cut into ``splits`` parts along the first column, each part along the second, and so on. A file thus
    covers a narrow range of every column. Values that are more frequent than a part are split too.
    Returns the stored rows with their ``file`` number, and fails if they differ from those of ``df``.
    """
    rows, cells = df.count(), 1
    placed = df.withColumn("_cell", F.lit(0).cast("long"))
    for column in columns:
        cells *= splits
        others = [c for c in columns if c != column]
        numbered = dense_ids(placed, "_place", [F.col(c) for c in ("_cell", column, *others)])
        placed = numbered.withColumn("_cell", F.floor(F.col("_place") * min(cells, rows) / F.lit(max(rows, 1)))).drop("_place")
    files = max(1, min(cells, rows))
    placed.withColumnRenamed("_cell", "file").repartition(files, "file").write.partitionBy("file").parquet(path)
    stored = df.sparkSession.read.schema(T.StructType([*df.schema.fields, T.StructField("file", T.LongType())])).parquet(path)
    if not table_differences(df, stored.drop("file")).isEmpty():
        raise RuntimeError(f"the rows stored in {path} differ from those written")
    return stored


def files_per_lookup(stored: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: its distinct values, the files, and how many of them a lookup of one value must read on average.

    A lookup reads the files whose least and greatest value enclose the one that it asks for. A column without values has no lookups and a NULL mean."""
    edges = stored.groupBy("file").agg(*[f(c).alias(f"{name}_{c}") for c in columns for f, name in ((F.min, "least"), (F.max, "greatest"))])
    files, found = edges.count(), []
    for column in columns:
        ranges = F.broadcast(edges.select(F.col(f"least_{column}").alias("least"), F.col(f"greatest_{column}").alias("greatest")))
        read = stored.select(F.col(column).alias("value")).dropna().distinct().join(ranges, F.col("value").between(F.col("least"), F.col("greatest")))
        by_value = read.groupBy("value").agg(F.count(F.lit(1)).alias("files"))
        found.append(by_value.agg(F.count(F.lit(1)).alias("lookups"), F.avg("files").alias("mean_files")).select(
            F.lit(column).alias("column_name"), "lookups", F.lit(files).cast("long").alias("files"), "mean_files"))
    return reduce(DataFrame.unionByName, found)
