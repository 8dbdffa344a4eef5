"""Tables that grow batch by batch, each batch in a folder of its own.

A batch that is run again after a failure replaces its folder, so it counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        # An empty batch makes the table readable before the first one.
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.path}/batch=-1")

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Store the rows of a batch and return them as stored."""
        folder = f"{self.path}/batch={batch}"
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def read(self, until: int | None = None) -> DataFrame:
        """All rows, or those of the batches before ``until``, with their ``batch``."""
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])).parquet(self.path)
        return rows if until is None else rows.where(rows["batch"] < until)
