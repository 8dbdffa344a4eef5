"""Usage reports over the activity log and the upsert-style star."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import row_digest
from starmart.functions.text import is_nonempty, user_id
from starmart.functions.time import from_epoch_ms
from starmart.operators.aggregate import count_changes
from starmart.operators.asof import join_as_of
from starmart.operators.ids import dense_ids
from starmart.operators.ordering import preview, top_k
from starmart.plans.music.inputs import PLAY_PAGE, plays, user_plays

# Width of the time slices used to spread one user's plays over many tasks.
SLICE_MS = 60_000


def plays_by_hour_and_level(log: DataFrame) -> DataFrame:
    """Plays per UTC hour of day and subscription level."""
    p = plays(log)
    return p.groupBy(F.hour(from_epoch_ms(F.col("ts"))).alias("hour"), F.col("level")) \
        .agg(F.count(F.lit(1)).alias("plays"))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC day of the event time: distinct logged-in users, plays and paid plays."""
    is_play = F.col("page") == F.lit("NextSong")
    return log.groupBy(F.to_date(from_epoch_ms(F.col("ts"))).alias("day")).agg(
        F.count_distinct(F.when(is_nonempty(F.col("userId")), F.col("userId"))).alias("active_users"),
        F.count_if(is_play).alias("plays"),
        F.count_if(is_play & (F.col("level") == F.lit("paid"))).alias("paid_plays"),
    )


def session_summary(log: DataFrame) -> DataFrame:
    """Per (user, session): events, plays, first and last event time and length in seconds."""
    rows = log.where(is_nonempty(F.col("userId")))
    agg = rows.groupBy(user_id(F.col("userId")).alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == F.lit("NextSong")).alias("plays"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    )
    return agg.select(
        "user_id", "session_id", "events", "plays",
        from_epoch_ms(F.col("_first")).alias("first_event"),
        from_epoch_ms(F.col("_last")).alias("last_event"),
        ((F.col("_last") - F.col("_first")) / F.lit(1000.0)).alias("seconds"),
    )


def user_level_changes(log: DataFrame) -> DataFrame:
    """Users whose level changed between consecutive plays, with first and last level
    and the number of changes. A user's plays are compared in one-minute slices
    and the slice edges afterwards, so no single task holds a whole busy user."""
    rows = user_plays(log).select(user_id(F.col("userId")).alias("user_id"), "ts", "sessionId",
                                  "itemInSession", "level")
    changes = count_changes(rows, "user_id", ["ts", "sessionId", "itemInSession", "level"], "level",
                            F.floor(F.col("ts") / F.lit(SLICE_MS)))
    return changes.where(F.col("changes") > 0).select(
        "user_id", F.col("first_value").alias("first_level"), F.col("last_value").alias("last_level"),
        F.col("changes").cast("long").alias("changes"),
    )


def unmatched_plays(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """Plays no song record matches exactly (title, artist name, duration), grouped by
    the text they carry, with play and distinct-user counts."""
    keys = song_files.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                             F.col("duration").alias("length")).distinct()
    missing = plays(log).join(keys, ["song", "artist", "length"], "left_anti")
    return missing.groupBy("song", "artist", "length").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(is_nonempty(F.col("userId")), F.col("userId"))).alias("users"),
    )


def preview_plays(log: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` plays by time, session, item and log file."""
    cols = ["ts", "userId", "sessionId", "itemInSession", "song"]
    order = [F.col(c).asc() for c in ("ts", "sessionId", "itemInSession", "log_file", "userId", "song")]
    return preview(plays(log).select(*cols, "log_file"), n, order).select(*cols)


def top_songs_by_plays(songplays: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played catalog songs, ranked, with title and artist name."""
    counts = songplays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = top_k(counts, k, [F.col("plays").desc(), F.col("song_id").asc()])
    names = catalog.select("song_id", "title", "artist_name")
    return top.join(names, "song_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "song_id", "title", "artist_name", "plays"
    )


def top_artists_by_plays(songplays: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played artists, ranked, with name and distinct listeners."""
    counts = songplays.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    top = top_k(counts, k, [F.col("plays").desc(), F.col("artist_id").asc()])
    return top.join(artists.select("artist_id", "name"), "artist_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "artist_id", "name", "plays", "listeners"
    )


def late_log_rows(log: DataFrame) -> DataFrame:
    """Per log file: its rows, the rows whose UTC event date is before the file's
    date (delivered late), and the largest delay in days. Late rows explain why a
    run-date slice and an event-date count differ."""
    file_day = F.to_date(F.regexp_extract(F.col("log_file"), r"(\d{4}-\d{2}-\d{2})-events\.json$", 1))
    event_day = F.to_date(from_epoch_ms(F.col("ts")))
    delay = F.datediff(file_day, event_day)
    return log.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 0).alias("late_rows"),
        F.greatest(F.max(delay), F.lit(0)).alias("max_delay_days"),
    )


def shared_artist_names(song_files: DataFrame) -> DataFrame:
    """Artist names used by more than one artist id. Plays carry only the name, so
    such names can match songs of either artist."""
    per_name = song_files.groupBy(F.col("artist_name").alias("name")).agg(
        F.count_distinct("artist_id").alias("artist_ids"),
        F.min("artist_id").alias("first_artist_id"),
        F.max("artist_id").alias("last_artist_id"),
        F.count(F.lit(1)).alias("song_records"),
    )
    return per_name.where(F.col("artist_ids") > 1)


def reused_sessions(log: DataFrame) -> DataFrame:
    """Session ids used by more than one user, with their users and rows: such
    sessions make (sessionId, itemInSession) name rows of different users."""
    rows = log.where(is_nonempty(F.col("userId")))
    per_session = rows.groupBy("sessionId").agg(
        F.count_distinct("userId").alias("users"), F.count(F.lit(1)).alias("rows"))
    return per_session.where(F.col("users") > 1)


def near_miss_plays(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """Plays whose title and artist name match a song record but whose length equals
    none of those records' durations (a rounded or shifted length), per title and
    artist: plays, distinct lengths seen and the smallest and largest duration."""
    exact = song_files.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                              F.col("duration").alias("length")).distinct()
    named = song_files.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist")).agg(
        F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration"))
    missed = plays(log).join(exact, ["song", "artist", "length"], "left_anti")
    near = missed.join(named, ["song", "artist"], "inner")
    return near.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("length").alias("lengths"),
        F.min("min_duration").alias("min_duration"),
        F.max("max_duration").alias("max_duration"),
    )


FEEDBACK = {"thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist"}


def song_feedback(log: DataFrame) -> DataFrame:
    """Plays, thumbs and playlist additions per (song, artist). Repeated log rows count once.

    Feedback names no song in the log. It goes to the latest play of its user and session that began at or
    before it; of plays at the same moment, to the one with the largest item, song and artist. Feedback without
    such a play is left out."""
    used = ["userId", "sessionId", "ts", "page", "itemInSession", "song", "artist"]
    others = row_digest([c for c in log.columns if c not in (*used, "log_file")])
    events = log.where(F.col("page").isin(PLAY_PAGE, *FEEDBACK.values())).select(*used, *others).distinct() \
        .select("userId", "sessionId", F.timestamp_millis("ts").alias("at"), "page", "itemInSession", "song", "artist")
    heard = plays(events).select("userId", "sessionId", "at", "itemInSession", "song", "artist")
    given = events.where(F.col("page").isin(*FEEDBACK.values())).select("userId", "sessionId", "at", "page")
    order = F.struct("itemInSession", "song", "artist")
    credited = join_as_of(given, heard, ["userId", "sessionId"], "at", "at", order, "play").where("play IS NOT NULL")
    all_rows = heard.select("song", "artist", F.lit(PLAY_PAGE).alias("page")).unionByName(credited.select("play.song", "play.artist", "page"))
    of_page = lambda page: F.count_if(F.col("page") == page)
    return all_rows.groupBy("song", "artist").agg(of_page(PLAY_PAGE).alias("plays"), *[of_page(p).alias(n) for n, p in FEEDBACK.items()])


def songs_played_together(log: DataFrame, most: int = 10) -> DataFrame:
    """For each song, the ``most`` songs that share the most sessions with it, ranked from 1.

    Songs are distinct (song, artist) pairs, and a session is a (userId, sessionId) pair in which repeats of a
    song count once. Ties go to the first song and then artist in code-point order. Songs without a companion are absent."""
    heard = plays(log).where("song IS NOT NULL AND artist IS NOT NULL").select("userId", "sessionId", "song", "artist").distinct()
    # Pairs are many times the plays, so they carry numbers, which also rank like the songs, and are counted one way round.
    songs = dense_ids(heard.select("song", "artist").distinct(), "one", [F.col("song"), F.col("artist")])
    heard = heard.join(songs, ["song", "artist"]).select("userId", "sessionId", "one")
    pairs = heard.join(heard.withColumnRenamed("one", "other"), ["userId", "sessionId"]).where("one < other")
    shared = pairs.groupBy("one", "other").agg(F.count(F.lit(1)).alias("sessions"))
    both = shared.select(F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))).alias("pair"),
                         "sessions").select("pair.*", "sessions")
    rank = F.row_number().over(Window.partitionBy("one").orderBy(F.desc("sessions"), "other"))
    kept = both.withColumn("rank", rank).where(F.col("rank") <= most)
    others = songs.select(F.col("one").alias("other"), F.col("song").alias("other_song"), F.col("artist").alias("other_artist"))
    return kept.join(songs, "one").join(others, "other").select("song", "artist", "rank", "other_song", "other_artist", "sessions")
