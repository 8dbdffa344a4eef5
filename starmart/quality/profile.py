"""Column profiles of raw tables.

Exact per-column statistics are computed on a long form (table, column, value)
of the data, so several tables and all their columns share one grouped pass;
partial aggregation removes repeated values inside each map task before the
shuffle. Column lists come from the schema (metadata), never from the data.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.ordering import union_all

COLUMN_LIST = "table_name string, column_name string, position int"


def column_list(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    rows = [(t, c, i) for t, df in tables.items() for i, c in enumerate(df.columns)]
    return spark.createDataFrame(rows, COLUMN_LIST)


def _as_text(df: DataFrame):
    """Column values as text, with floating-point zeros normalised so values that
    are equal as numbers are equal as text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c)
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def long_form(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value) for every cell of every table, as text."""
    parts = []
    for name, df in tables.items():
        text = _as_text(df)
        parts.append(text.unpivot([], [f"`{c}`" for c in text.columns], "column_name", "value")
                     .select(F.lit(name).alias("table_name"), "column_name", "value"))
    return union_all(*parts)


def profile_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact number of distinct non-null values per table and column."""
    spark = next(iter(tables.values())).sparkSession
    counts = long_form(tables).where(F.col("value").isNotNull()) \
        .groupBy("table_name", "column_name").agg(F.count_distinct("value").alias("distinct_values"))
    return column_list(spark, tables).join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))


def profile_cardinality_approx(tables: Mapping[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per table and column.

    One pass per table with a DataSketches HLL sketch per column (2**lg_k
    buckets; lg_k=14 gives a relative standard error near 0.8%). The sketches
    are small fixed-size objects merged across tasks, and small columns are
    counted exactly by the sketch's list mode.
    """
    parts = []
    for name, df in tables.items():
        text = _as_text(df)
        aliases = [f"c{i}" for i in range(len(text.columns))]
        one = text.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(f"`{c}`"), lg_k)).alias(a)
                         for c, a in zip(text.columns, aliases, strict=True)])
        names = F.create_map(*[x for a, c in zip(aliases, text.columns, strict=True) for x in (F.lit(a), F.lit(c))])
        parts.append(one.unpivot([], aliases, "_alias", "approx_distinct").select(
            F.lit(name).alias("table_name"), names[F.col("_alias")].alias("column_name"),
            F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("long").alias("approx_distinct")))
    return union_all(*parts)


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: type name, non-null count and whether any value is missing."""
    parts = []
    for name, df in tables.items():
        aliases = [f"c{i}" for i in range(len(df.columns))]
        one = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.col(f"`{c}`")).alias(a) for c, a in zip(df.columns, aliases, strict=True)])
        names = F.create_map(*[x for a, c in zip(aliases, df.columns, strict=True) for x in (F.lit(a), F.lit(c))])
        types = F.create_map(*[x for a, f in zip(aliases, df.schema.fields, strict=True)
                               for x in (F.lit(a), F.lit(f.dataType.simpleString()))])
        parts.append(one.unpivot(["_rows"], aliases, "_alias", "non_null").select(
            F.lit(name).alias("table_name"), names[F.col("_alias")].alias("column_name"),
            types[F.col("_alias")].alias("data_type"), F.col("non_null").cast("long").alias("non_null"),
            (F.col("non_null") < F.col("_rows")).alias("has_missing")))
    return union_all(*parts)


def profile_describe(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column of text tables: filled count, distinct count, the most
    frequent value (ties to the smallest) and its frequency."""
    spark = next(iter(tables.values())).sparkSession
    per_value = long_form(tables).where(F.col("value").isNotNull()) \
        .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))
    per_column = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"), top.alias("_top"))
    return column_list(spark, tables).join(per_column, ["table_name", "column_name"], "left").select(
        "table_name", "column_name",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
        F.col("_top.value").alias("top"),
        (-F.col("_top.neg")).cast("long").alias("freq"),
    )


def filled_fields(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per source, every field that some record fills, its type and the number of records that do."""
    nulls = profile_nulls(sources)
    return nulls.where("non_null > 0").select(F.col("table_name").alias("source"), F.col("column_name").alias("field_name"),
                                              F.col("data_type").alias("field_type"), F.col("non_null").alias("filled"))


def any_missing(df: DataFrame) -> Column:
    """True when some column of the row is NULL."""
    return reduce(Column.__or__, [F.col(f"`{c}`").isNull() for c in df.columns])
