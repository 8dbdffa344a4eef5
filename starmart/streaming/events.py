"""Log events without repeats, appended as daily files arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starmart.session import use_job_settings
from starmart.streaming.logs import read_log_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_unique_events(spark: SparkSession, log_dir: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Append each event of the log files not yet seen that no earlier row equals, and stop.

    A repeat is recognised however late it comes, so the state keeps every distinct event. It
    is held in RocksDB, on disk rather than in the executors' heap, and spread by event over
    as many partitions as the first run has for shuffles."""
    session = use_job_settings(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    query = (read_log_stream(session, log_dir, max_files_per_trigger).dropDuplicates()
             .writeStream.format("parquet")
             .option("path", output)
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
