"""Which column sets identify the rows of a table, and which columns tables can be joined on."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.ordering import union_all
from starmart.session import work_dir

# Candidates that are checked in one pass over the rows, and pairs of rows that are compared for each that fails.
TOGETHER, PAIRS = 64, 10_000


def minimal_keys(agreeing: Iterable[int], columns: int) -> set[int]:
    """The smallest column sets that no set of ``agreeing`` covers. Sets are numbers with a bit per column."""
    keys = {0}
    for agree in agreeing:
        differing = [1 << c for c in range(columns) if not agree >> c & 1]
        hit = {key for key in keys if any(key & bit for bit in differing)}
        longer = {key | bit for key in keys - hit for bit in differing}
        keys = hit | {key for key in longer if not any(other & key == other for other in hit)}
        keys = {key for key in keys if not any(other != key and other & key == other for other in keys)}
    return keys


def _agreements(rows: DataFrame, candidates: list[int], columns: int) -> set[int]:
    """Column sets in which two rows agree that also agree in a candidate; none for candidates that are keys.

    The grouping carries only row numbers. Cells are looked up for some pairs of each candidate that fails, which is
    enough to rule it out."""
    cells = [F.col("cells")[c] for c in range(columns)]
    asked = F.posexplode(F.array(*[F.xxhash64(F.lit(key), *[cells[c] for c in range(columns) if key >> c & 1]) for key in candidates]))
    ends = rows.select("row", asked.alias("candidate", "key")).groupBy("candidate", "key").agg(F.min("row").alias("a"), F.max("row").alias("b"))
    some = F.row_number().over(Window.partitionBy("candidate").orderBy("a", "b"))
    pairs = ends.where("a <> b").withColumn("nth", some).where(F.col("nth") <= PAIRS).select("a", "b").distinct().persist()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    found = rows.join(F.broadcast(wanted), "row").groupBy("row").agg(F.min("cells").alias("cells"))
    both = pairs.join(found.select(F.col("row").alias("a"), F.col("cells").alias("x")), "a").join(found.select(F.col("row").alias("b"), F.col("cells").alias("y")), "b")
    agree = sum((F.when(F.col("x")[c] == F.col("y")[c], F.lit(1 << c)).otherwise(0) for c in range(columns)), F.lit(0))
    masks = {row[0] for row in both.select(agree.cast("long")).distinct().collect()}
    pairs.unpersist()
    return masks


def candidate_keys(df: DataFrame, table_name: str, sample_rows: int = 20_000) -> DataFrame:
    """Every smallest set of columns without NULLs in which no two distinct rows agree.

    Returns ``table_name``, ``key_columns`` (in the table's order, joined by commas) and ``column_count``; a table without any key
    has one row with NULL and 0. Rows that are repeated exactly count once. A table of at most one row needs no column: its key is empty text.

    Two rows that agree in some columns rule out all keys within these. Candidates are the smallest sets that no known pair
    rules out. Each pass over the rows checks them and finds further pairs, until all candidates hold. A sample
    of the rows goes first, which leaves few candidates to check on all.
    """
    spark = df.sparkSession
    filled = df.agg(F.count(F.lit(1)), *[F.count(F.col(f"`{c}`")) for c in df.columns]).first()
    complete = [c for c, n in zip(df.columns, filled[1:], strict=True) if n == filled[0]]
    path = f"{work_dir(spark, 'keys')}/rows"
    value = lambda c: F.col(f"`{c}`") + F.lit(0.0) if isinstance(df.schema[c].dataType, T.DoubleType) else F.col(f"`{c}`")
    cells = F.array(*[F.xxhash64(value(c)) for c in complete]).cast("array<long>")
    df.select(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], *[F.col(f"`{c}`").isNull() for c in df.columns]).alias("row"),
              cells.alias("cells")).write.parquet(path)
    rows = spark.read.parquet(path)
    share = min(1.0, sample_rows / max(1, filled[0]))
    agreeing: set[int] = set()
    for part in (rows.where(F.pmod("row", F.lit(1 << 30)) < int(share * (1 << 30))), rows):
        held: set[int] = set()
        while open_ := sorted(minimal_keys(agreeing, len(complete)) - held):
            found = _agreements(part, open_[:TOGETHER], len(complete))
            agreeing |= found
            held |= {key for key in open_[:TOGETHER] if not any(key & agree == key for agree in found)}
    keys = [[c for i, c in enumerate(complete) if key >> i & 1] for key in minimal_keys(agreeing, len(complete))]
    listed = [(table_name, ",".join(key), len(key)) for key in keys] or [(table_name, None, 0)]
    return spark.createDataFrame(listed, "table_name string, key_columns string, column_count int")


def _comparable(df: DataFrame, column: str) -> Column:
    """A value as text that is equal for equal numbers of any type, and never equal for a text and a number."""
    value = F.col(f"`{column}`")
    if isinstance(df.schema[column].dataType, T.NumericType):
        return F.concat(F.lit("n"), (value.cast("double") + F.lit(0.0)).cast("string"))
    return F.concat(F.lit("t"), value.cast("string"))


def joinable_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of columns of different tables that share a value, in both directions.

    Per pair: the distinct values of the first column, how many of them the other one has, and whether it has all. Numbers
    are compared by value as doubles. Values are grouped once, with the set of columns that hold them; only the counts of
    these sets are then combined.
    """
    names = [(t, c) for t, df in tables.items() for c in df.columns]
    cells = []
    for number, (table, column) in enumerate(names):
        cells.append((table, F.struct(F.lit(number).alias("column"), _comparable(tables[table], column).alias("value"))))
    long = union_all(*[df.select(F.explode(F.array(*[cell for t, cell in cells if t == table])).alias("cell")).select("cell.*")
                       for table, df in tables.items()])
    held = long.where("value IS NOT NULL").groupBy("value").agg(F.sort_array(F.collect_set("column")).alias("columns"))
    sets = held.groupBy("columns").agg(F.count(F.lit(1)).alias("n"))
    pairs = sets.select("n", "columns", F.explode("columns").alias("a")).select("n", "a", F.explode("columns").alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.sum("n").alias("shared_values"))
    own = shared.where("a = b").select("a", F.col("shared_values").alias("distinct_values"))
    listed = next(iter(tables.values())).sparkSession.createDataFrame([(i, t, c) for i, (t, c) in enumerate(names)], "i int, t string, c string")
    left = listed.select(F.col("i").alias("a"), F.col("t").alias("table_name"), F.col("c").alias("column_name"))
    right = listed.select(F.col("i").alias("b"), F.col("t").alias("other_table"), F.col("c").alias("other_column"))
    return (shared.join(own, "a").join(left, "a").join(right, "b").where("table_name <> other_table")
            .select("table_name", "column_name", "other_table", "other_column", "distinct_values", "shared_values",
                    (F.col("shared_values") == F.col("distinct_values")).alias("contained")))
