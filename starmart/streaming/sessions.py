"""Listening sessions by inactivity, kept current as log files arrive in any order.

Events of one user within half an hour always share a session. Each batch therefore only adds
their count, first and last time per user and half hour to the stored ones. Sessions follow from these few
rows, so a late event may lengthen a session or join two, and no old event is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import is_nonempty, user_id
from starmart.functions.time import from_epoch_ms
from starmart.plans.music.inputs import PLAY_PAGE
from starmart.session import use_job_settings
from starmart.spec import schema
from starmart.sinks.batches import BatchTable
from starmart.streaming.logs import read_log_stream

GAP_MS = 30 * 60_000
L = T.LongType()
PARTS = schema(("user_id", T.IntegerType()), ("half_hour", L), ("first", L), ("last", L), ("events", L), ("plays", L))


def _sums() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("plays").alias("plays")]


def session_parts(log: DataFrame) -> DataFrame:
    """Events of logged-in users per user and half hour."""
    one = log.where(is_nonempty(F.col("userId"))).select(
        user_id(F.col("userId")).alias("user_id"), F.floor(F.col("ts") / GAP_MS).alias("half_hour"), F.col("ts").alias("first"), F.col("ts").alias("last"),
        F.lit(1).cast("long").alias("events"), F.coalesce(F.col("page") == PLAY_PAGE, F.lit(False)).cast("long").alias("plays"))
    return one.groupBy("user_id", "half_hour").agg(*_sums())


def sessions_from_parts(parts: DataFrame) -> DataFrame:
    """Join parts to sessions in which no event comes more than 30 minutes after the one before."""
    by_user = Window.partitionBy("user_id").orderBy("half_hour")
    merged = parts.groupBy("user_id", "half_hour").agg(*_sums())
    opens = F.coalesce(F.col("first") - F.lag("last").over(by_user) > GAP_MS, F.lit(True)).cast("int")
    return (merged.withColumn("opens", opens).withColumn("session", F.sum("opens").over(by_user)).groupBy("user_id", "session").agg(*_sums())
            .select("user_id", from_epoch_ms(F.col("first")).alias("session_start"), from_epoch_ms(F.col("last")).alias("session_end"), "events", "plays"))


def run_incremental_sessions(spark: SparkSession, log_dir: str, output: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Add every log file not yet seen and stop. ``current_sessions`` reads the result."""
    use_job_settings(spark)
    table = BatchTable(spark, output, PARTS)

    def add(batch: DataFrame, number: int) -> None:
        table.write(session_parts(batch), number)

    query = (read_log_stream(spark, log_dir, max_files_per_trigger).writeStream
             .foreachBatch(add)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_sessions(spark: SparkSession, output: str) -> DataFrame:
    """One row per session of all files processed so far."""
    return sessions_from_parts(BatchTable(spark, output, PARTS).read())
