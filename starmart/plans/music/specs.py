"""Declared tables of the music models."""

from __future__ import annotations

from pyspark.sql import types as T

from starmart.plans.music.staging import STAGING_EVENTS, STAGING_SONGS, WHOLE
from starmart.spec import TableSpec, schema

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()

UPSERT = {
    "songs": TableSpec("songs", schema(("song_id", S), ("title", S), ("artist_id", S), ("year", I),
                                       ("duration", D)),
                       key=("song_id",), not_null=("song_id", "title", "artist_id", "year", "duration")),
    "artists": TableSpec("artists", schema(("artist_id", S), ("name", S), ("location", S), ("latitude", D),
                                           ("longitude", D)),
                         key=("artist_id",), not_null=("artist_id", "name", "location")),
    "users": TableSpec("users", schema(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S),
                                       ("level", S)),
                       key=("user_id",), not_null=("user_id",)),
    "time": TableSpec("time", schema(("time_id", L), ("start_time", TS), ("hour", I), ("day", I), ("week", I),
                                     ("month", I), ("year", I), ("weekday", I)),
                      key=("time_id",), not_null=("time_id",)),
    "songplays": TableSpec("songplays", schema(("songplay_id", L), ("start_time", TS), ("user_id", I),
                                               ("song_id", S), ("artist_id", S), ("session_id", L),
                                               ("location", S), ("user_agent", S)),
                           key=("songplay_id",),
                           not_null=("songplay_id", "start_time", "user_id", "session_id", "location",
                                     "user_agent")),
}

_TEXT_256 = 256


def _texts(columns: T.StructType) -> dict[str, int]:
    """The usual limit for each text column."""
    return {f.name: _TEXT_256 for f in columns.fields if f.dataType == S}


WAREHOUSE = {
    "staging_events": TableSpec("staging_events", STAGING_EVENTS, max_length=_texts(STAGING_EVENTS), int_range=("sessionid",)),
    "staging_songs": TableSpec("staging_songs", STAGING_SONGS, max_length=_texts(STAGING_SONGS)),
    "songplays": TableSpec("songplays", schema(("playid", S), ("start_time", TS), ("userid", I), ("level", S),
                                               ("songid", S), ("artistid", S), ("sessionid", L),
                                               ("location", S), ("user_agent", S)),
                           key=("playid",), not_null=("playid", "start_time", "userid"),
                           max_length={"playid": 32, "level": _TEXT_256, "songid": _TEXT_256,
                                       "artistid": _TEXT_256, "location": _TEXT_256,
                                       "user_agent": _TEXT_256}, int_range=("sessionid",)),
    "users": TableSpec("users", schema(("userid", I), ("first_name", S), ("last_name", S), ("gender", S),
                                       ("level", S)),
                       key=("userid",), not_null=("userid",),
                       max_length={c: _TEXT_256 for c in ("first_name", "last_name", "gender", "level")}),
    "songs": TableSpec("songs", schema(("song_id", S), ("title", S), ("artist_id", S), ("year", I),
                                       ("duration", WHOLE)),
                       key=("song_id",), not_null=("song_id",),
                       max_length={"song_id": _TEXT_256, "title": _TEXT_256, "artist_id": _TEXT_256}),
    "artists": TableSpec("artists", schema(("artist_id", S), ("name", S), ("location", S),
                                           ("latitude", WHOLE), ("longitude", WHOLE)),
                         key=("artist_id",), not_null=("artist_id",),
                         max_length={"artist_id": _TEXT_256, "name": _TEXT_256, "location": _TEXT_256}),
    "time": TableSpec("time", schema(("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", S),
                                     ("year", I), ("weekday", S)),
                      key=("start_time",), not_null=("start_time",),
                      max_length={"month": _TEXT_256, "weekday": _TEXT_256}),
}

# Order in which the warehouse gate inspects its tables.
WAREHOUSE_GATE_ORDER = ("staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time")
