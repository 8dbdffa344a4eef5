"""A song holding most plays is split across tasks when the catalog is too large to
broadcast: adaptive execution marks the join as skewed and splits the hot partition."""


from starmart.plans.music import activity
from starmart.session import use_job_settings
from tests.rows import log_frame, log_row, song_frame, song_row

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def test_hot_song_join_is_split(spark):
    # Made-up catalog and plays: one song takes almost all plays.
    use_job_settings(spark)
    saved = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        songs = song_frame(spark, [song_row(song_id=f"SO{i}", title=f"T{i}", file_name=f"song_data/{i}.json")
                                   for i in range(40)])
        hot = [log_row(ts=i, song="T0", artist="Band", length=100.0, sessionId=i) for i in range(6000)]
        cold = [log_row(ts=10**6 + i, song=f"T{i % 40}", artist="Band", length=100.0) for i in range(400)]
        facts = activity.warehouse_fact_from_raw(log_frame(spark, hot + cold).repartition(8), songs)
        rows = facts.collect()
        assert sum(r.songid == "SO0" for r in rows) == 6000 + 10
        plan = facts._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        assert "skew=true" in plan
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
