"""Users and time dimensions and the songplays fact, per load style."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import hash_key
from starmart.functions.text import user_id
from starmart.functions.time import calendar_parts, from_epoch_ms, from_epoch_ms_seconds
from starmart.operators.ids import dense_ids
from starmart.operators.joins import match_inner, match_left, salted_match_left
from starmart.operators.aggregate import dedupe_by_key
from starmart.plans.music.inputs import plays, user_plays
from starmart.plans.music.staging import stage_events, stage_songs

USER_COLUMNS = ("user_id", "first_name", "last_name", "gender", "level")
PLAY_COLUMNS = ("ts", "sessionId", "itemInSession", "log_file")


def play_order() -> list:
    return [F.col(c) for c in PLAY_COLUMNS]
MATCH_KEYS = [("song", "title"), ("artist", "artist_name"), ("length", "duration")]


def user_first_last(user_rows: DataFrame) -> DataFrame:
    """Per user: names and gender of the earliest play, level of the latest, with the
    order values (ts, sessionId, itemInSession) of both ends.

    One grouped aggregation: ``min`` over a struct that starts with the order
    columns picks the earliest row; for the latest, the order columns are
    bit-inverted (an exact order reversal for integers) so the same ``min`` also
    breaks remaining ties by the smallest level. Both aggregate partially in each
    map task, so a user with a large share of the plays does not load one
    reducer.
    """
    first = F.struct(F.col("ts").alias("ts"), F.col("sessionId").alias("sid"),
                     F.col("itemInSession").alias("item"), F.col("firstName").alias("first_name"),
                     F.col("lastName").alias("last_name"), F.col("gender").alias("gender"))
    last = F.struct(F.bitwise_not("ts").alias("nts"), F.bitwise_not("sessionId").alias("nsid"),
                    F.bitwise_not(F.col("itemInSession").cast("long")).alias("nitem"),
                    F.col("level").alias("level"))
    return user_rows.groupBy(user_id(F.col("userId")).alias("user_id")).agg(
        F.min(first).alias("first"), F.min(last).alias("last")
    )


def users_from_ends(ends: DataFrame) -> DataFrame:
    return ends.select(
        "user_id",
        F.col("first.first_name").alias("first_name"),
        F.col("first.last_name").alias("last_name"),
        F.col("first.gender").alias("gender"),
        F.col("last.level").alias("level"),
    )


def dim_users(log: DataFrame, variant: str) -> DataFrame:
    """Users dimension.

    upsert: one row per user, names from the first play and level from the last.
    lake: one row per user, every value from one play (the first).
    warehouse: distinct (userid, names, gender, level) tuples over all plays.
    """
    if variant == "upsert":
        return users_from_ends(user_first_last(user_plays(log)))
    if variant == "lake":
        one = F.struct("ts", "sessionId", "itemInSession", "firstName", "lastName", "gender", "level")
        picked = user_plays(log).groupBy(user_id(F.col("userId")).alias("user_id")).agg(F.min(one).alias("p"))
        return picked.select("user_id", F.col("p.firstName").alias("first_name"),
                             F.col("p.lastName").alias("last_name"), F.col("p.gender").alias("gender"),
                             F.col("p.level").alias("level"))
    if variant == "warehouse":
        staged = stage_events(plays(log))
        return staged.select("userid", F.col("firstname").alias("first_name"),
                             F.col("lastname").alias("last_name"), "gender", "level").distinct()
    raise ValueError(f"unknown variant {variant!r}")


def _time_columns(start: str, weekday: str) -> list:
    return [F.col(start).alias("start_time"),
            *[c.alias(n) for n, c in calendar_parts(F.col(start), weekday).items()]]


def dim_time(log: DataFrame, variant: str, fact: DataFrame | None = None) -> DataFrame:
    """Time dimension.

    upsert: one row per play, time_id from 1 in play order, Monday 0.
    lake: one row per distinct play time, time_id from 0 in time order, Sunday 1.
    warehouse: one row per fact row (pass the fact), whole seconds, Sunday 0,
    month and weekday as text.
    """
    if variant == "upsert":
        rows = plays(log).select(*PLAY_COLUMNS)
        numbered = dense_ids(rows, "time_id", play_order(), start=1)
        return numbered.select("time_id", from_epoch_ms(F.col("ts")).alias("_start")) \
            .select("time_id", *_time_columns("_start", "monday0"))
    if variant == "lake":
        times = plays(log).select("ts").distinct()
        numbered = dense_ids(times, "time_id", [F.col("ts")], start=0)
        return numbered.select("time_id", from_epoch_ms(F.col("ts")).alias("_start")) \
            .select("time_id", *_time_columns("_start", "sunday1"))
    if variant == "warehouse":
        if fact is None:
            raise ValueError("the warehouse time table is built from the songplays fact")
        parts = calendar_parts(F.col("start_time"), "sunday0")
        return fact.select(
            "start_time", parts["hour"].alias("hour"), parts["day"].alias("day"),
            parts["week"].alias("week"), parts["month"].cast("string").alias("month"),
            parts["year"].alias("year"), parts["weekday"].cast("string").alias("weekday"),
        )
    raise ValueError(f"unknown variant {variant!r}")


def upsert_matches(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play once, with the smallest matching catalog song id and its artist
    id, or NULL ids when no song matches.

    The catalog is reduced to one row per match key first, so the join keeps
    exactly one row per play; no side is forced to broadcast, and a hot song is
    split across tasks by adaptive skew handling.
    """
    unique = dedupe_by_key(catalog, ["title", "artist_name", "duration"],
                           [F.col("song_id"), F.col("artist_id")]) \
        .select("title", "artist_name", "duration", "song_id", "artist_id")
    return match_left(plays(log), unique, MATCH_KEYS)


def time_from_songplays(songplays: DataFrame) -> DataFrame:
    """Upsert time rows from the numbered upsert fact: the fact is numbered in play
    order, and plays tied in that order share their time, so its ids serve as time
    ids without sorting the plays again."""
    return songplays.select(F.col("songplay_id").alias("time_id"), *_time_columns("start_time", "monday0"))


def songplays_upsert(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play once with its matched ids (see ``upsert_matches``), numbered
    from 1 in play order."""
    matched = upsert_matches(log, catalog)
    rows = matched.select(*PLAY_COLUMNS, "userId", "song_id", "artist_id", "location", "userAgent")
    tie_break = [F.col(c) for c in ("userId", "song_id", "artist_id", "location", "userAgent")]
    numbered = dense_ids(rows, "songplay_id", [*play_order(), *tie_break], start=1)
    return numbered.select(
        "songplay_id",
        from_epoch_ms(F.col("ts")).alias("start_time"),
        user_id(F.col("userId")).alias("user_id"),
        "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplays_lake(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays paired with each matching catalog song (unmatched plays drop), numbered
    from 0 in play order, with year and month of the start time."""
    matched = match_inner(plays(log), catalog.select("title", "artist_name", "duration", "song_id", "artist_id"),
                          MATCH_KEYS)
    rows = matched.select("ts", "sessionId", "itemInSession", "log_file", "userId", "level", "song_id",
                          "artist_id", "location", "userAgent")
    order = [F.col(c) for c in ("ts", "sessionId", "itemInSession", "song_id", "log_file", "userId", "level",
                                "artist_id", "location", "userAgent")]
    numbered = dense_ids(rows, "songplay_id", order, start=0)
    start = from_epoch_ms(F.col("ts"))
    return numbered.select(
        "songplay_id",
        start.alias("start_time"),
        user_id(F.col("userId")).alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.year(start).alias("year"),
        F.month(start).alias("month"),
    )


def songplays_warehouse(staged_events: DataFrame, staged_songs: DataFrame,
                        salt_buckets: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged plays left-joined to staged song rows on title, artist name and
    whole-second duration (fan-out kept), keyed by an MD5 of session and second.

    With ``salt_buckets`` the join is salted (see ``joins.salted_match_left``), for
    songs too hot for adaptive skew handling. ``keep`` names event columns to place first."""
    events = staged_events.where(F.col("page") == F.lit("NextSong"))
    songs = staged_songs.select("title", "artist_name", F.col("duration").alias("song_duration"),
                                "song_id", "artist_id")
    pairs = [("song", "title"), ("artist", "artist_name"), ("length", "song_duration")]
    if salt_buckets:
        matched = salted_match_left(events, songs, pairs, ["sessionid", "ts", "iteminsession"], salt_buckets)
    else:
        matched = match_left(events, songs, pairs)
    start = from_epoch_ms_seconds(F.col("ts"))
    return matched.select(
        *keep,
        hash_key(F.col("sessionid"), start).alias("playid"),
        start.alias("start_time"),
        "userid", "level",
        F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"),
        "sessionid", "location", F.col("useragent").alias("user_agent"),
    )


def warehouse_fact_from_raw(log: DataFrame, song_files: DataFrame) -> DataFrame:
    return songplays_warehouse(stage_events(log), stage_songs(song_files))
