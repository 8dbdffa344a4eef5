"""Quantiles of numeric columns from stored sketches, kept current load by load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.ordering import union_all
from starmart.sinks.batches import BatchTable
from starmart.spec import schema

SKETCHES = schema(("table_name", T.StringType()), ("column_name", T.StringType()), ("filled", T.LongType()), ("sketch", T.BinaryType()))
PROBABILITIES = (0.05, 0.25, 0.5, 0.75, 0.95)


def sketch_columns(tables: Mapping[str, DataFrame], k: int = 2000) -> DataFrame:
    """A KLL sketch and the number of filled values of every numeric column. With ``k`` of 2000 ranks are off by about 0.1%."""
    parts = []
    for table, df in tables.items():
        numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
        one = df.agg(*[F.struct(F.count(F.col(f"`{c}`")).alias("filled"), F.kll_sketch_agg_double(F.col(f"`{c}`").cast("double"), k).alias("sketch")).alias(f"c{i}")
                       for i, c in enumerate(numeric)])
        columns = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"c{i}.filled"), F.col(f"c{i}.sketch"))
                            for i, c in enumerate(numeric)])
        parts.append(one.select(F.inline(columns)))
    return union_all(*parts)


class ColumnQuantiles:
    """Sketches of all loads so far. A load that is added again under its number replaces the earlier one."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, SKETCHES)

    def add(self, tables: Mapping[str, DataFrame], load: int) -> None:
        """Summarise the rows of new files. Nothing that was loaded before is read."""
        self.table.write(sketch_columns(tables), load)

    def read(self) -> DataFrame:
        """Per column and probability, the value at about that share of the filled values; NULL if there are none."""
        filled = F.col("filled") > 0
        merged = self.table.read().groupBy("table_name", "column_name").agg(
            F.sum("filled").alias("filled"), F.kll_merge_agg_double(F.when(filled, F.col("sketch"))).alias("sketch"))
        levels = F.array(*map(F.lit, PROBABILITIES))
        values = F.when(filled, F.kll_sketch_get_quantile_double("sketch", levels)).otherwise(F.array_repeat(F.lit(None).cast("double"), len(PROBABILITIES)))
        return (merged.select("table_name", "column_name", "filled", F.inline(F.arrays_zip(levels.alias("probability"), values.alias("value"))))
                .select("table_name", "column_name", "probability", "filled", "value"))
