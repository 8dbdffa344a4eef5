"""Warehouse staging: raw fields by exact name, typed, whole-number measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.numeric import to_whole_decimal
from starmart.functions.text import user_id
from starmart.sources.files import render_run_path

WHOLE = T.DecimalType(18, 0)

STAGING_EVENTS = T.StructType([T.StructField(n, t, True) for n, t in [
    ("artist", T.StringType()), ("auth", T.StringType()), ("firstname", T.StringType()),
    ("gender", T.StringType()), ("iteminsession", T.IntegerType()), ("lastname", T.StringType()),
    ("length", WHOLE), ("level", T.StringType()), ("location", T.StringType()),
    ("method", T.StringType()), ("page", T.StringType()), ("registration", WHOLE),
    ("sessionid", T.LongType()), ("song", T.StringType()), ("status", T.IntegerType()),
    ("ts", T.LongType()), ("useragent", T.StringType()), ("userid", T.IntegerType()),
]])

STAGING_SONGS = T.StructType([T.StructField(n, t, True) for n, t in [
    ("num_songs", T.IntegerType()), ("artist_id", T.StringType()), ("artist_name", T.StringType()),
    ("artist_latitude", WHOLE), ("artist_longitude", WHOLE), ("artist_location", T.StringType()),
    ("song_id", T.StringType()), ("title", T.StringType()), ("duration", WHOLE), ("year", T.IntegerType()),
]])

# Log field that fills each staging column (fields are matched by exact name).
EVENT_FIELDS = {
    "artist": "artist", "auth": "auth", "firstname": "firstName", "gender": "gender",
    "iteminsession": "itemInSession", "lastname": "lastName", "length": "length", "level": "level",
    "location": "location", "method": "method", "page": "page", "registration": "registration",
    "sessionid": "sessionId", "song": "song", "status": "status", "ts": "ts",
    "useragent": "userAgent", "userid": "userId",
}

RUN_PATH_TEMPLATE = "log_data/{year}/{month:02d}/{date}-events.json"


def stage_events(log: DataFrame) -> DataFrame:
    """One typed staging row per log row, repeats and late rows kept."""
    cols = []
    for f in STAGING_EVENTS.fields:
        src = F.col(EVENT_FIELDS[f.name])
        if f.name == "userid":
            cols.append(user_id(src.cast("string")).alias(f.name))
        elif f.dataType == WHOLE:
            cols.append(to_whole_decimal(src.try_cast("double")).alias(f.name))
        else:
            cols.append(src.try_cast(f.dataType).alias(f.name))
    return log.select(*cols)


def stage_songs(song_files: DataFrame) -> DataFrame:
    """One typed staging row per song record; twins and re-issues stay separate."""
    cols = []
    for f in STAGING_SONGS.fields:
        src = F.col(f.name)
        cols.append((to_whole_decimal(src.try_cast("double")) if f.dataType == WHOLE
                     else src.try_cast(f.dataType)).alias(f.name))
    return song_files.select(*cols)


def run_slice(log: DataFrame, run_date: dt.date, template: str = RUN_PATH_TEMPLATE) -> DataFrame:
    """Staged rows of the one log file delivered on ``run_date``, whatever their event time.

    The path comes from the run date; the equality filter reaches the Parquet scan
    (or selects the file, for a file tree)."""
    path = render_run_path(template, run_date)
    return stage_events(log.where(F.col("log_file") == F.lit(path)))
