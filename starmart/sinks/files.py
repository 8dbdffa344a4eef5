"""File and table writers with the load semantics the jobs need."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sinks.folders import escape_folder, write_folders

# What stands for NULL in the CSV files written here.
NULL_TEXT = "\\N"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Parquet with ``overwrite``, ``append``, ``ignore`` (no-op when present) or ``error``."""
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite",
                      cluster: bool = False, writers: int | None = None) -> None:
    """Write Parquet partitioned by ``by``.

    With ``cluster`` the rows are first hash-partitioned on ``by``, giving one
    file per directory (for dimensions with many directories). The number
    of writer tasks is explicit (``writers``, default the cluster's parallelism):
    with a column-only repartition, adaptive execution would merge the small
    shuffle into one task that then creates every directory alone. Otherwise
    each task writes its own rows, sorted by ``by`` so it opens one file per
    directory at a time; data already range-partitioned on time gives few files
    per task.
    """
    if cluster:
        write_folders(df, path, by, writers or df.sparkSession.sparkContext.defaultParallelism, mode)
    else:
        df.sortWithinPartitions(*by).write.mode(mode).partitionBy(*by).parquet(path)


def write_csv(df: DataFrame, path: str, header: bool, mode: str = "overwrite") -> None:
    """UTF-8 CSV that ``starmart.sources.files.read_written_csv`` reads back unchanged.

    All fields are quoted, doubled quotes escape quotes, surrounding spaces are kept and NULL is written as
    ``NULL_TEXT``, so commas, quotes, line breaks, padding and empty text all survive.
    Only a text that equals ``NULL_TEXT`` comes back as NULL."""
    (df.write.mode(mode)
       .option("header", header)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("quoteAll", True)
       .option("escape", '"')
       .option("nullValue", NULL_TEXT)
       .option("lineSep", "\n")
       .option("encoding", "UTF-8")
       .csv(path))


def reset_tables(spark: SparkSession, root: str, specs: Mapping[str, T.StructType]) -> None:
    """Recreate each table under ``root`` empty, with its declared columns."""
    for name, schema in specs.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{root}/{name}")


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` by name and type; columns ``df`` lacks are NULL."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def append_rows(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append by column name; a rerun appends again (no conflict rule)."""
    align_to(df, schema).write.mode("append").parquet(path)


def refresh_table(df: DataFrame, path: str) -> None:
    """Full reload: replace the table's content with ``df``."""
    df.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, by: str, values: Sequence) -> None:
    """Replace the partitions of ``values`` in a table partitioned by column ``by``, and leave the others.

    A value without rows in ``df`` gets an empty partition, so nothing of an earlier load stays."""
    written = Observation()  # notes the values while their rows are written, so ``df`` is neither read twice nor kept
    df.observe(written, F.collect_set(F.struct(by)).alias("values")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
    filled = {str(row[0]) for row in written.get["values"]}
    columns = T.StructType([f for f in df.schema.fields if f.name != by])
    for value in sorted({str(v) for v in values} - filled):
        df.sparkSession.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path}/{by}={escape_folder(value)}")


def create_table_as(df: DataFrame, path: str, if_not_exists: bool = True) -> None:
    """Materialise a query: skip an existing table, or fail on one."""
    df.write.mode("ignore" if if_not_exists else "errorifexists").parquet(path)


def query_table_name(name: str, path: str) -> str:
    """A catalog name that belongs to one folder, so that two runs never share a table."""
    return f"{name}_{hashlib.md5(path.rstrip('/').encode('utf-8')).hexdigest()}"


def drop_query_table(spark: SparkSession, name: str, path: str) -> None:
    """Forget the table of ``name`` in ``path``. Its files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {query_table_name(name, path)}")


def write_query_table(df: DataFrame, name: str, path: str, partition_key: Sequence[str],
                      cluster_key: Sequence[str], buckets: int) -> None:
    """Store a key-unique table laid out for one access path: bucketed by its
    partition key and sorted by partition and clustering key within each bucket.
    A lookup on the partition key then reads one bucket. Rows are dealt to tasks
    by bucket first, so there is one file for each."""
    (df.repartition(buckets, *partition_key).write.mode("overwrite")
       .bucketBy(buckets, *partition_key)
       .sortBy(*partition_key, *cluster_key)
       .option("path", path)
       .saveAsTable(name))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: Mapping[str, str] | None = None) -> None:
    """Publish a table to a relational database over JDBC (replace or append)."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=dict(properties or {}))
