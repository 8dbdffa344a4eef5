"""Lake-style dimensions may keep any one record per id. Checked against the raw
rows: one output row per id, and every output row equals some source row."""

import pytest
from pyspark.sql import functions as F

from starmart.plans.music import tables
from starmart.sources import raw
from tests.support import data_root


def _check(out, source, key):
    assert out.count() == source.select(key).distinct().count()
    assert out.groupBy(key).count().where("count > 1").count() == 0
    cond = [out[c].eqNullSafe(source[c]) for c in out.columns]
    assert out.join(source, cond, "left_anti").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lake_songs_and_artists_are_real_records(spark, scale):
    root = data_root(scale)
    songs = raw.load(spark, root, "song_files")
    _check(tables.dim_songs_lake(spark, root), songs.select("song_id", "title", "artist_id", "year", "duration"),
           "song_id")
    artist_rows = songs.select("artist_id", F.col("artist_name").alias("name"),
                               F.col("artist_location").alias("location"),
                               F.col("artist_latitude").alias("latitude"),
                               F.col("artist_longitude").alias("longitude"))
    out = tables.dim_artists_lake(spark, root)
    assert out.count() == artist_rows.select("artist_id").distinct().count()
    cond = [out[c].eqNullSafe(artist_rows[c]) for c in out.columns]
    assert out.join(artist_rows, cond, "left_anti").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lake_users_come_from_one_play(spark, scale):
    root = data_root(scale)
    log = raw.load(spark, root, "listen_log")
    plays = log.where((F.col("page") == "NextSong") & (F.col("userId") != "")).select(
        F.col("userId").cast("int").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level")
    out = tables.dim_users_lake(spark, root)
    assert out.count() == plays.select("user_id").distinct().count()
    cond = [out[c].eqNullSafe(plays[c]) for c in out.columns]
    assert out.join(plays, cond, "left_anti").count() == 0
