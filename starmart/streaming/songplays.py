"""Warehouse songplays, appended incrementally as log files arrive.

A stream-static left join of new plays against the staged song rows; the fact
key is the MD5 of session and second, so no state is needed and the result of
all runs equals the batch fact over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.music.activity import songplays_warehouse
from starmart.plans.music.staging import stage_events
from starmart.session import use_job_settings
from starmart.streaming.logs import read_log_stream


def run_incremental_songplays(spark: SparkSession, log_dir: str, staged_songs: DataFrame, output: str,
                              checkpoint: str, max_files_per_trigger: int | None = None,
                              salt_buckets: int | None = None) -> None:
    """Process every log file not yet seen (per the checkpoint), append its
    songplays to the Parquet table at ``output`` and stop.

    Adaptive execution splits a song that takes a large share of a batch's plays. With
    ``salt_buckets`` the join is salted over that many partitions per song instead,
    which repeats the song table."""
    use_job_settings(spark)
    log = read_log_stream(spark, log_dir, max_files_per_trigger)
    fact = songplays_warehouse(stage_events(log), staged_songs, salt_buckets=salt_buckets)
    query = (fact.writeStream.format("parquet")
             .option("path", output)
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
