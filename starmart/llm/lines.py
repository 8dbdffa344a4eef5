"""Removal of lines that many documents share, over levelled sorted runs of line hashes.

Line keys are counted batch by batch. Each batch is merge-anti-joined with the keys
already known to be common, its remaining counts become a new sorted run, and runs
of one level are merged into a run of the next once enough have gathered. The keys that
reach the threshold in a merge are common from then on. Runs are bucketed by key, so a
merge or an anti-join never shuffles a stored run. Hashes have 128 bits. All work is done
by DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = " \t\n\x0b\x0c\r"
KEY = ["high", "low"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    is_ascii = F.length(bare) == F.octet_length(bare)
    return F.when(is_ascii, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def hashes(*values: Column) -> list[Column]:
    """The two halves of a 128-bit hash."""
    return [F.xxhash64(F.lit(0), *values), F.xxhash64(F.lit(1), *values)]


class LineRuns:
    """Document counts of line keys in sorted runs under a shared folder.

    ``fanout`` runs of a level are merged into one of the next level. A key found in
    ``min_docs`` documents becomes common and is no longer counted. Until ``close``, each run
    is also a table of the session's current database, as bucketed files need one.
    """

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 2):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.root = work_dir(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.common: list[str] = []
        self.tables: list[str] = []

    def _write(self, run: DataFrame) -> str:
        name = f"{self.root.rsplit('/', 1)[1]}-{len(self.tables)}".replace("-", "_")
        self.tables.append(name)
        (run.write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
            .option("path", f"{self.root}/{name}").saveAsTable(name))
        return name

    def _read(self, runs: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self.spark.table, runs))

    def uncounted(self, keys: DataFrame) -> DataFrame:
        """Counts of a batch without the common keys. The batch is counted before it is joined, so that a
        key found in very many rows is shuffled as few."""
        counts = keys.groupBy(*KEY).agg(F.count(F.lit(1)).alias("docs"))
        if not self.common:
            return counts
        known = self._read(self.common).select(*KEY, F.lit(True).alias("known"))
        return counts.join(known.hint("merge"), KEY, "left").where("known is null").drop("known")

    def merged(self, runs: list[str]) -> DataFrame:
        """The sums of several runs."""
        return self._read(runs).groupBy(*KEY).agg(F.sum("docs").alias("docs"))

    def add(self, keys: DataFrame) -> None:
        """Count a batch: one row (high, low) for each document and distinct key in it."""
        self.levels[0].append(self._write(self.uncounted(keys)))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            run = self._write(self.merged(self.levels[level]))
            found = self.spark.table(run).where(F.col("docs") >= self.min_docs).select(*KEY)
            if self.common:
                found = found.unionByName(self._read(self.common))
            self.common = [self._write(found.distinct())]
            self.levels[level] = []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)

    def common_keys(self) -> DataFrame:
        """Distinct keys (high, low) found in at least ``min_docs`` documents of all batches."""
        runs = [run for level in self.levels for run in level]
        self.merged(runs).where(F.col("docs") >= self.min_docs).select(*KEY).write.parquet(f"{self.root}/common")
        return self.spark.read.parquet(f"{self.root}/common")

    def close(self) -> None:
        """Drop the tables of the runs. Their files stay in the work folder."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_common_lines(docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text",
                      batch_docs: int = 200_000_000, whole_col: str | None = None) -> DataFrame:
    """Drop from every document the lines whose key at least ``min_docs`` documents hold.

    Returns all columns of ``docs`` with the text replaced, plus ``n_lines`` (before
    dropping) and ``n_dropped``. A NULL or empty text is one empty line and comes back
    empty. Lines without anything but white space have no key and always stay. Every row
    counts as a document, so a repeated row counts again. An empty table gives an empty one.
    Columns named like an added one are replaced.
    Lines are counted in batches of about ``batch_docs`` documents, at least four. A batch takes in
    whole partitions of ``docs``.
    With ``whole_col``, a column of that name holds the text as it was before.
    """
    spark = docs.sparkSession
    identity = hashes(F.col(id_col), F.col(text_col))
    keys = F.transform(_lines(text_col), lambda line: F.struct(
        *[h.alias(name) for h, name in zip(hashes(line_key(line)), KEY, strict=True)],
        (F.length(line_key(line)) > 0).alias("counts")))
    staged_path = f"{work_dir(spark, 'lines')}/keys"
    batches = max(4, -(-docs.count() // batch_docs))
    docs.select(F.pmod(F.spark_partition_id(), F.lit(batches)).alias("batch"), identity[0].alias("row_high"), identity[1].alias("row_low"), keys.alias("keys")).write.partitionBy("batch").parquet(staged_path)
    staged = spark.read.schema("batch int, row_high long, row_low long, keys array<struct<high: long, low: long, counts: boolean>>").parquet(staged_path)

    runs = LineRuns(spark, min_docs)
    try:
        for batch in range(batches):
            part = staged.where(F.col("batch") == batch)
            runs.add(part.select(F.explode(F.array_distinct("keys")).alias("key")).where("key.counts").select("key.high", "key.low"))
        common = runs.common_keys().withColumn("common", F.lit(True))
    finally:
        runs.close()
    placed = staged.select("row_high", "row_low", F.posexplode("keys").alias("at", "key")).select(
        "row_high", "row_low", "at", "key.high", "key.low")
    marks = (placed.join(common, KEY, "left")
             .groupBy("row_high", "row_low")
             .agg(F.sort_array(F.collect_set(F.struct("at", F.coalesce("common", F.lit(False)).alias("common")))).alias("marks"))
             .where(F.exists("marks", lambda mark: mark["common"]))
             .select(F.col("row_high").alias("_high"), F.col("row_low").alias("_low"), F.col("marks.common").alias("_marks")))

    joined = docs.join(marks, (identity[0] == F.col("_high")) & (identity[1] == F.col("_low")), "left")
    lines = _lines(text_col)
    kept = F.filter(lines, lambda line, at: ~F.get("_marks", at))
    text = F.when(F.col("_marks").isNull(), F.coalesce(text_col, F.lit(""))).otherwise(F.array_join(kept, "\n"))
    dropped = F.when(F.col("_marks").isNull(), 0).otherwise(F.size(F.filter("_marks", lambda mark: mark)))
    return joined.select(
        *[text.alias(c) if c == text_col else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped", whole_col)],
        F.size(lines).cast("long").alias("n_lines"),
        dropped.cast("long").alias("n_dropped"),
        *([docs[text_col].alias(whole_col)] if whole_col else []),
    )
