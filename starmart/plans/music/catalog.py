"""Song and artist dimensions and the catalog plays are matched against."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.aggregate import dedupe_by_key
from starmart.plans.music.staging import stage_songs

SONG_COLUMNS = ("song_id", "title", "artist_id", "year", "duration")
ARTIST_COLUMNS = ("artist_id", "name", "location", "latitude", "longitude")

# First record wins: records are read in file-name order; identical file names are copies.
def record_order() -> list:
    return [F.col("file_name"), *[F.col(c) for c in SONG_COLUMNS]]


def artist_record_order() -> list:
    return [F.col("file_name"), F.col("artist_name"), F.col("artist_location"),
            F.col("artist_latitude"), F.col("artist_longitude")]


def _artist_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def dim_songs(song_files: DataFrame, variant: str) -> DataFrame:
    """Songs dimension.

    upsert and lake: one row per song id, from its first record by file name (the
    lake style accepts any record; the first one is as good and reproducible).
    warehouse: distinct (song_id, title, artist_id, year, whole-second duration).
    """
    if variant in ("upsert", "lake"):
        return dedupe_by_key(song_files, ["song_id"], record_order()).select(*SONG_COLUMNS)
    if variant == "warehouse":
        return stage_songs(song_files).select(*SONG_COLUMNS).distinct()
    raise ValueError(f"unknown variant {variant!r}")


def dim_artists(song_files: DataFrame, variant: str) -> DataFrame:
    """Artists dimension.

    upsert and lake: one row per artist id from its first song record by file name.
    warehouse: distinct (artist_id, name, location, whole-degree coordinates).
    """
    if variant in ("upsert", "lake"):
        return _artist_columns(dedupe_by_key(song_files, ["artist_id"], artist_record_order()))
    if variant == "warehouse":
        return _artist_columns(stage_songs(song_files)).distinct()
    raise ValueError(f"unknown variant {variant!r}")


def song_catalog(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each song with the artist of its artist id; songs without an artist row drop."""
    a = artists.select("artist_id", F.col("name").alias("artist_name"), F.col("location").alias("artist_location"))
    return songs.join(a, "artist_id", "inner").select(
        "song_id", "title", "duration", "year", "artist_id", "artist_name", "artist_location"
    )
