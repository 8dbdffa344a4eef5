"""Plays matched to the closest song record instead of an equal one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import user_id
from starmart.operators.similar import similar_texts
from starmart.plans.music.inputs import plays

# Largest accepted difference between a play's length and a song's duration.
MAX_SECONDS_OFF = 1.0


def _plain(text: str) -> Column:
    return F.lower(F.trim(F.col(text)))


def closest_songs(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """Every play with the song of the same title and artist, whatever their letter case and
    outer spaces, whose duration is nearest to the play's length and at most a second off.

    Each distinct (song, artist, length) is resolved once. Both sides also join on slices of
    two seconds, so that only lengths near a duration are compared."""
    heard = plays(log).select("song", "artist", "length").distinct()
    slice_of = lambda seconds: F.floor(F.col(seconds) / 2)
    wanted = heard.select("*", _plain("song").alias("t"), _plain("artist").alias("a"), slice_of("length").alias("s"))
    near = F.sequence(slice_of("duration") - 1, slice_of("duration") + 1)
    songs = song_files.where(F.col("duration").isNotNull()).select(
        _plain("title").alias("t"), _plain("artist_name").alias("a"), "duration", "song_id", "artist_id").distinct() \
        .withColumn("s", F.explode(near))
    off = F.round(F.abs(F.col("duration") - F.col("length")), 5)
    best = wanted.join(songs, ["t", "a", "s"]).withColumn("seconds_off", off) \
        .where(F.col("seconds_off") <= MAX_SECONDS_OFF).groupBy("song", "artist", "length") \
        .agg(F.min(F.struct("seconds_off", "song_id", "artist_id")).alias("best"))
    return plays(log).join(best, ["song", "artist", "length"], "left").select(
        "ts", "sessionId", "itemInSession", user_id(F.col("userId")).alias("user_id"),
        "best.song_id", "best.artist_id", "best.seconds_off")


def misspelt_titles(log: DataFrame, song_files: DataFrame, edits: int = 2) -> DataFrame:
    """Songs heard under a title and artist that no song record has, with the record that was probably meant.

    That is one of the same artist whose title is at most ``edits`` typing errors away, the nearest first, then the
    first title and song id. Letter case and outer spaces don't count. Songs without such a record are left out.
    """
    heard = plays(log).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays")).withColumn("t", _plain("song")).withColumn("a", _plain("artist"))
    songs = song_files.select("title", "artist_name", "song_id", _plain("title").alias("similar"), _plain("artist_name").alias("a")).distinct()
    exact = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"))
    missed = heard.join(exact, ["song", "artist"], "left_anti")
    near = similar_texts(missed.select("t"), songs.select("similar"), edits).withColumnRenamed("text", "t")
    best = F.min(F.struct("distance", "title", "song_id")).alias("best")
    found = missed.join(near, "t").join(songs, ["similar", "a"]).groupBy("song", "artist", "plays").agg(best)
    return found.select("song", "artist", "plays", "best.title", "best.song_id", F.col("best.distance").alias("typing_errors"))
