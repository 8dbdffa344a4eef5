"""Warehouse songplays from two streams: plays, and song records that may come later.

New plays are matched with all songs so far, and new songs with all earlier plays. Plays without a song are
published with NULL ids. They stand in a table of their own, of which each batch writes a new
version without those that found their song. Matched plays are only ever added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.music.activity import songplays_warehouse
from starmart.plans.music.inputs import PLAY_PAGE
from starmart.plans.music.specs import WAREHOUSE
from starmart.plans.music.staging import STAGING_EVENTS, STAGING_SONGS, stage_events, stage_songs
from starmart.session import use_job_settings
from starmart.sinks.versioned import VersionedTable
from starmart.sinks.batches import BatchTable
from starmart.streaming.logs import read_log_stream, read_song_stream

PLAY = ("play_batch", "play")
FACT = WAREHOUSE["songplays"].schema
PLAY_ID = [T.StructField(name, T.LongType()) for name in PLAY]
# The event columns that songplays are made of, and those that find the song, which plays without one need no more.
SONG_KEYS = ("song", "artist", "length")
USED = [f for f in STAGING_EVENTS.fields if f.name in (*SONG_KEYS, "page", "sessionid", "ts", "userid", "level", "location", "useragent")]


class ResolvedSongplays:
    """The stored plays, songs and songplays below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.plays = BatchTable(spark, f"{root}/plays", T.StructType([*PLAY_ID, *USED]))
        self.songs = BatchTable(spark, f"{root}/songs", STAGING_SONGS)
        self.matched = BatchTable(spark, f"{root}/matched", T.StructType([*PLAY_ID, *FACT.fields]))
        self.open = VersionedTable(spark, f"{root}/unmatched")

    def apply(self, batch: DataFrame, number: int) -> None:
        """Add a batch of staged ``event`` and ``song`` structs. The same batch may be applied again."""
        events = batch.where("event IS NOT NULL").select("event.*").where(F.col("page") == PLAY_PAGE)
        new_plays = self.plays.write(events.select(F.lit(number).cast("long").alias("play_batch"), F.monotonically_increasing_id().alias("play"), "*"), number)
        new_songs = self.songs.write(batch.where("song IS NOT NULL").select("song.*"), number)
        fresh = songplays_warehouse(new_plays, self.songs.read(number + 1), keep=PLAY)
        late = songplays_warehouse(self.plays.read(number), new_songs, keep=PLAY).where("songid IS NOT NULL")
        self.matched.write(fresh.where("songid IS NOT NULL").unionByName(late), number)
        unmatched = new_plays.drop(*SONG_KEYS)
        if number > 0:
            unmatched = unmatched.unionByName(self.open.read(number - 1).select(*unmatched.columns))
        found = self.matched.read(number + 1).where(F.col("batch") == number).select(*PLAY).distinct()
        self.open.commit(unmatched.join(found, list(PLAY), "left_anti"), number)

    def read(self) -> DataFrame:
        """All songplays: a row per play and matching song record, and one with NULL ids for each play without any."""
        version = self.open.latest_version()
        if version is None:
            return self.matched.read().select(*FACT.names)
        no_songs, keys = self.songs.read(-1), {f.name: F.lit(None).cast(f.dataType) for f in USED if f.name in SONG_KEYS}
        unmatched = songplays_warehouse(self.open.read(version).withColumns(keys), no_songs)
        return self.matched.read(version + 1).select(*FACT.names).unionByName(unmatched)


def run_resolved_songplays(spark: SparkSession, log_dir: str, song_dir: str, output: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Process every log and song file not yet seen and stop. ``ResolvedSongplays.read`` gives the result."""
    use_job_settings(spark)
    table = ResolvedSongplays(spark, output)
    events = stage_events(read_log_stream(spark, log_dir, max_files_per_trigger))
    songs = stage_songs(read_song_stream(spark, song_dir, max_files_per_trigger))
    event, song = F.struct(*events.columns).alias("event"), F.struct(*songs.columns).alias("song")
    both = events.select(event, F.lit(None).cast(songs.schema).alias("song")).unionByName(songs.select(F.lit(None).cast(events.schema).alias("event"), song))
    query = (both.writeStream.foreachBatch(table.apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
