"""From raw documents to packed training sequences, in stages that each store their result.

Every stage takes all documents that its predecessor kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontaminate, jaccard, language, lines, packing
from starmart.llm.store import import_on_workers
from starmart.session import work_dir


def _on(docs: DataFrame, used: tuple[str, ...], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``stage`` keeps, with all columns. It sees only the ``used`` ones under their names, so
    that none of the others can be taken for a column that it adds."""
    names = {c: f"_column_{i}" for i, c in enumerate(docs.columns) if c not in used}
    return stage(docs.withColumnsRenamed(names)).select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognisable language; their ``lang`` becomes the predicted one."""
    model = language.learn(docs)
    return _on(docs, ("doc_id", "text", "lang"), lambda own: language.identify(own, model).where(language.is_identified())
               .withColumn("lang", F.col("lang_pred")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that ten or more share.

    Copies of a document make all its lines common. Of the documents that would lose their whole
    text, one of each text therefore stays as it was, the one with the least id. Documents that
    were blank before go.
    """
    return _on(docs, ("doc_id", "text", "n_chars"), lambda own: _without_repeated_lines(spark, own))


def _without_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    cleaned = lines.drop_common_lines(docs, min_docs=10, whole_col="_whole")
    has_text = lambda c: F.length(F.btrim(c, F.lit(lines.WHITE_SPACE))) > 0
    path = f"{work_dir(spark, 'cleaned')}/docs"
    (cleaned.withColumn("_emptied", ~has_text("text")).withColumn("text", F.when(F.col("_emptied"), F.col("_whole")).otherwise(F.col("text")))
     .where(~F.col("_emptied") | has_text("_whole")).select(*docs.columns, "_emptied").write.parquet(path))
    stored = spark.read.parquet(path)
    least = F.min_by(F.struct(*docs.columns), F.struct(F.col("doc_id").isNull(), "doc_id"))
    whole = stored.where("_emptied").groupBy(*lines.hashes(F.col("text"))).agg(least.alias("doc")).select("doc.*")
    kept = stored.where("not _emptied").select(*docs.columns).unionByName(whole)
    return kept.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates.

    Texts that share an id are documents of their own, so a unique one stays even if another is a
    copy. Rows with a NULL id are not compared and all stay.
    """
    # The id and 62 bits of the text's hash as one number, in the order of the ids.
    digest = F.shiftrightunsigned(F.xxhash64("text"), 2)
    number = F.col("doc_id").cast("decimal(19,0)") * F.lit(2**62).cast("decimal(19,0)") + digest
    numbered = docs.withColumn("_number", number.cast("decimal(38,0)"))
    groups = jaccard.near_duplicates(numbered, width=5, percent=80, id_col="_number")
    kept = groups.where(F.col("component_id") == F.col("_number")).select("_number").distinct()
    chosen = numbered.join(kept, "_number", "left_semi").dropDuplicates(["_number"])
    return chosen.select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _on(docs, ("doc_id", "text"), lambda own: decontaminate.find_contamination(own, benchmark, width=10).where("n_hit = 0"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as token pieces with their places in full sequences."""
    return packing.pack_documents(docs, capacity=2048)


STAGES = [
    ("language", keep_identified),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, storing each result in the shared work folder."""
    import_on_workers(spark)
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
