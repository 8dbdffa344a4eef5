"""The corpus operators applied to whole tables: each function takes a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontaminate, jaccard, language, lattice, lines, ngrams, packing, shard, toxicity, warc
from starmart.llm.secrets import SecretLedger
from starmart.llm.store import import_on_workers
from starmart.session import work_dir


def _bucket(id_col: str, of: int) -> Column:
    """A fixed bucket of the id, by which rows are held out from training."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(of))


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    import_on_workers(spark)
    return spark.read.parquet(f"{root}/{table}.parquet")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings of one label (cosine of 0.93 or more): links, component and the one to keep."""
    return lattice.near_vectors(_read(spark, root, "embeddings"), least=0.93)


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot in a reproducible global shuffle over 40 shards."""
    text = F.coalesce("text", F.lit(""))
    rows = _read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shard.shuffle_to_shards(rows, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of the benchmark, and of which items."""
    found = decontaminate.find_contamination(_read(spark, root, "documents"), _read(spark, root, "benchmark"), width=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a third of the documents is held out from training."""
    docs = _read(spark, root, "documents").select("doc_id", "text", (_bucket("doc_id", 3) == 1).alias("held_out"))
    labels = _read(spark, root, "labels").where(_bucket("doc_id", 3) != 1).select("doc_id", "toxic")
    model = toxicity.learn(docs.join(labels, "doc_id"))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that ten or more documents share."""
    cleaned = lines.drop_common_lines(_read(spark, root, "documents"), min_docs=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as tokens, packed into sequences of at most 2048."""
    return packing.pack_documents(_read(spark, root, "documents"), capacity=2048)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    docs = _read(spark, root, "documents")
    model = language.learn(docs.where(_bucket("doc_id", 5) != 0))
    found = language.identify(docs.select("doc_id", "text", (_bucket("doc_id", 5) == 0).alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard.near_duplicates(_read(spark, root, "documents"), width=5, percent=80)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to a WARC archive and read back, with repeated payloads stored once."""
    return warc.archive_pages(_read(spark, root, "pages"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a trigram model; a tenth of the documents is held out from training."""
    docs = _read(spark, root, "documents").select("doc_id", "text", (_bucket("doc_id", 10) == 0).alias("held_out"))
    return ngrams.score(docs, ngrams.train(docs.where(~F.col("held_out")))).drop("text")


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where.

    The documents come in two deliveries; the second scans only texts that the first did not hold.
    """
    docs = _read(spark, root, "documents").select("doc_id", "text")
    ledger = SecretLedger(spark, f"{work_dir(spark, 'secrets')}/ledger")
    for delivery in range(2):
        ledger.scan(docs.where(F.coalesce(_bucket("doc_id", 2), F.lit(0)) == delivery))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return ledger.findings(docs).select("doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                                        F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))
