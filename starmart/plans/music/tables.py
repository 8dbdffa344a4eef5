"""Music results computed from raw tables under a root folder.

Every function takes ``(spark, root)``: ``root`` holds ``song_files.parquet`` and
``listen_log.parquet``. Functions that write (jobs, merges, appends) write to a
fresh folder under the session's shared checkpoint folder and return what they
stored, read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.ids import dense_ids, next_id
from starmart.operators.merge import insert_ignore, upsert_columns, upsert_rows
from starmart.operators.ordering import union_all
from starmart.plans.music import activity, catalog, history, jobs, keyed, layouts, matching, reports, specs
from starmart.plans.music.inputs import plays, read_inputs, user_plays
from starmart.plans.music.staging import STAGING_EVENTS, run_slice, stage_events, stage_songs
from starmart.quality import checks
from starmart.session import use_job_settings, work_dir
from starmart.sinks.files import (
    append_rows,
    query_table_name,
    refresh_table,
    reset_tables,
    write_csv,
    write_parquet,
    write_partitioned,
    write_query_table,
)
from starmart.sources.files import read_written_csv
from starmart.sinks.versioned import VersionedTable
from starmart.sources import raw

# Split points used to show incremental loads: the target holds what came before,
# the batch what came after.
SONG_SPLIT_FILE = "song_data/8"
LOG_SPLIT_FILE = "log_data/2018/12/"
USER_SPLIT_TIME = "2018-12-01 00:00:00"
SLICE_DATE = dt.date(2018, 11, 15)


def _inputs(spark: SparkSession, root: str):
    use_job_settings(spark)
    return read_inputs(spark, root, "tables")


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_job_settings(spark)
    return raw.load(spark, root, "listen_log")


def _songs(spark: SparkSession, root: str) -> DataFrame:
    use_job_settings(spark)
    return raw.load(spark, root, "song_files")


# Dimensions -------------------------------------------------------------------

def dim_songs_upsert(spark, root):
    return catalog.dim_songs(_songs(spark, root), "upsert")


def dim_songs_lake(spark, root):
    out = work_dir(spark, "songs_lake")
    write_partitioned(catalog.dim_songs(_songs(spark, root), "lake"), out, ["year", "artist_id"], cluster=True)
    return spark.read.schema("song_id string, title string, duration double, year int, artist_id string") \
        .parquet(out).select(*catalog.SONG_COLUMNS)


def _refreshed(spark, label, df):
    """Drop and refill a table in full, then read it back."""
    out = work_dir(spark, label)
    refresh_table(df, out)
    return spark.read.parquet(out)


def dim_songs_warehouse(spark, root):
    return _refreshed(spark, "songs_warehouse", catalog.dim_songs(_songs(spark, root), "warehouse"))


def dim_artists_upsert(spark, root):
    return catalog.dim_artists(_songs(spark, root), "upsert")


def dim_artists_lake(spark, root):
    out = work_dir(spark, "artists_lake")
    write_parquet(catalog.dim_artists(_songs(spark, root), "lake"), out)
    return spark.read.parquet(out)


def dim_artists_warehouse(spark, root):
    return _refreshed(spark, "artists_warehouse", catalog.dim_artists(_songs(spark, root), "warehouse"))


def dim_users_upsert(spark, root):
    return activity.dim_users(_log(spark, root), "upsert")


def dim_users_lake(spark, root):
    out = work_dir(spark, "users_lake")
    write_parquet(activity.dim_users(_log(spark, root), "lake"), out)
    return spark.read.parquet(out)


def dim_users_warehouse(spark, root):
    return _refreshed(spark, "users_warehouse", activity.dim_users(_log(spark, root), "warehouse"))


def dim_time_upsert(spark, root):
    return activity.dim_time(_log(spark, root), "upsert")


def dim_time_lake(spark, root):
    out = work_dir(spark, "time_lake")
    write_partitioned(activity.dim_time(_log(spark, root), "lake"), out, ["year", "month"])
    return spark.read.schema("time_id bigint, start_time timestamp, hour int, day int, week int, weekday int, "
                             "year int, month int").parquet(out) \
        .select("time_id", "start_time", "hour", "day", "week", "month", "year", "weekday")


def dim_time_warehouse(spark, root):
    """Time rows of the warehouse fact, refilled after the fact is loaded."""
    song_files, log = _inputs(spark, root)
    fact = _refreshed(spark, "songplays_warehouse", activity.warehouse_fact_from_raw(log, song_files))
    return _refreshed(spark, "time_warehouse", activity.dim_time(log, "warehouse", fact=fact))


def song_catalog(spark, root):
    songs = _songs(spark, root)
    return catalog.song_catalog(catalog.dim_songs(songs, "upsert"), catalog.dim_artists(songs, "upsert"))


# Whole jobs --------------------------------------------------------------------

def build_music_star_upsert(spark, root):
    paths = jobs.run_music_star_upsert(spark, root, work_dir(spark, "music_upsert"))
    return spark.read.parquet(paths["songplays"])


def songplays_as_of(spark, root):
    """The plays of the star with history, each with its user as they were at that moment."""
    paths = jobs.run_music_star_as_of(spark, root, work_dir(spark, "music_as_of"))
    return spark.read.parquet(paths["songplays"])


def build_music_lake(spark, root):
    paths = jobs.run_music_lake(spark, root, work_dir(spark, "music_lake"))
    return jobs.read_lake_songplays(spark, paths["songplays"])


def build_music_warehouse(spark, root):
    paths = jobs.run_music_warehouse(spark, root, work_dir(spark, "music_warehouse"))
    return spark.read.parquet(paths["songplays"])


def build_keyed_tables(spark, root):
    return jobs.run_keyed_tables(spark, root, work_dir(spark, "music_keyed"))


# Staging ---------------------------------------------------------------------

def stage_events_table(spark, root):
    out = work_dir(spark, "staging_events")
    write_parquet(stage_events(_log(spark, root)), out)
    return spark.read.parquet(out)


def stage_songs_table(spark, root):
    out = work_dir(spark, "staging_songs")
    write_parquet(stage_songs(_songs(spark, root)), out)
    return spark.read.parquet(out)


def warehouse_run_slice(spark, root, run_date: dt.date = SLICE_DATE):
    out = work_dir(spark, "staging_slice")
    write_parquet(run_slice(_log(spark, root), run_date), out)
    return spark.read.parquet(out)


def append_slice_rerun(spark, root, run_date: dt.date = SLICE_DATE):
    """Append one day's staged rows twice to an empty staging table, as a rerun
    without reset does, and count the copies of each event."""
    out = work_dir(spark, "staging_rerun")
    reset_tables(spark, out, {"staging_events": STAGING_EVENTS})
    target = f"{out}/staging_events"
    slice_rows = run_slice(_log(spark, root), run_date)
    for _ in range(2):
        append_rows(slice_rows, target, STAGING_EVENTS)
    stored = spark.read.parquet(target)
    return stored.groupBy("sessionid", "iteminsession", "ts", "page").agg(F.count(F.lit(1)).alias("copies"))


# Keyed tables ------------------------------------------------------------------

def event_extract(spark, root):
    out = work_dir(spark, "event_extract")
    extract = keyed.event_extract(_log(spark, root))
    write_csv(extract, out, header=True)
    return read_written_csv(spark, out, extract.schema, header=True)


def _stored_query_table(spark, root, name):
    """The extract and lookup table ``name``, stored bucketed by its partition key and
    sorted by its clustering key."""
    extract = keyed.event_extract(_log(spark, root))
    out = work_dir(spark, f"keyed_{name}")
    table_name = query_table_name(name, out)
    part, clus, _ = keyed.TABLES[name]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_query_table(keyed.query_table(extract, name), table_name, out, part, clus, buckets)
    return extract, keyed.lookup_session(spark).table(table_name)


def session_item_table(spark, root):
    return _stored_query_table(spark, root, "session_item")[1]


def user_session_table(spark, root):
    return _stored_query_table(spark, root, "user_session")[1]


def song_listener_table(spark, root):
    return _stored_query_table(spark, root, "song_listener")[1]


def song_at_session_item(spark, root, session: int | None = None, item: int | None = None):
    extract, table = _stored_query_table(spark, root, "session_item")
    return keyed.song_at_session_item(extract, table, session, item)


def user_session_playlist(spark, root, user: int | None = None, session: int | None = None):
    extract, table = _stored_query_table(spark, root, "user_session")
    return keyed.user_session_playlist(extract, table, user, session)


def listeners_of_song(spark, root, song: str | None = None):
    extract, table = _stored_query_table(spark, root, "song_listener")
    return keyed.listeners_of_song(extract, table, song)


# Reports -----------------------------------------------------------------------

def plays_by_hour_and_level(spark, root):
    return reports.plays_by_hour_and_level(_log(spark, root))


def daily_active_users(spark, root):
    return reports.daily_active_users(_log(spark, root))


def session_summary(spark, root):
    return reports.session_summary(_log(spark, root))


def user_level_changes(spark, root):
    return reports.user_level_changes(_log(spark, root))


def unmatched_plays(spark, root):
    song_files, log = _inputs(spark, root)
    return reports.unmatched_plays(log, song_files)


def shared_artist_names(spark, root):
    return reports.shared_artist_names(_songs(spark, root))


def reused_sessions(spark, root):
    return reports.reused_sessions(_log(spark, root))


def near_miss_plays(spark, root):
    song_files, log = _inputs(spark, root)
    return reports.near_miss_plays(log, song_files)


def songplays_best_match(spark, root):
    """Every play with its closest catalog song."""
    song_files, log = _inputs(spark, root)
    return matching.closest_songs(log, song_files)


def misspelt_titles(spark, root):
    """Songs heard under a mistyped title, with the catalog song that was probably meant."""
    song_files, log = _inputs(spark, root)
    return matching.misspelt_titles(log, song_files)


def dim_users_history(spark, root):
    """Users with a version for each change of name, gender or level."""
    return history.user_versions(_log(spark, root))


def session_item_history(spark, root):
    """Every write to a (session, item) key, in arrival order."""
    return history.session_item_writes(keyed.event_extract(_log(spark, root)))


def lake_layout_options(spark, root):
    """Folders, files and size of the lake's songs table in three layouts."""
    return layouts.compare_song_layouts(spark, catalog.dim_songs(_songs(spark, root), "lake"),
                                        work_dir(spark, "song_layouts"))


def song_feedback(spark, root):
    return reports.song_feedback(_log(spark, root))


def songs_played_together(spark, root):
    return reports.songs_played_together(_log(spark, root))


def late_log_rows(spark, root):
    return reports.late_log_rows(_log(spark, root))


def preview_plays(spark, root):
    return reports.preview_plays(_log(spark, root))


def _upsert_star(spark, root):
    paths = jobs.run_music_star_upsert(spark, root, work_dir(spark, "music_upsert"))
    return {n: spark.read.parquet(p) for n, p in paths.items()}


def _upsert_plays(spark, root):
    """The upsert fact's rows without their sequence ids (ids do not change counts)."""
    song_files, log = _inputs(spark, root)
    songs, artists = catalog.dim_songs(song_files, "upsert"), catalog.dim_artists(song_files, "upsert")
    cat = catalog.song_catalog(songs, artists)
    matched = activity.upsert_matches(log, cat).select(
        "song_id", "artist_id", F.nullif(F.col("userId"), F.lit("")).try_cast("int").alias("user_id"))
    return matched, cat, artists


def top_songs_by_plays(spark, root):
    matched, cat, _ = _upsert_plays(spark, root)
    return reports.top_songs_by_plays(matched, cat)


def top_artists_by_plays(spark, root):
    matched, _, artists = _upsert_plays(spark, root)
    return reports.top_artists_by_plays(matched, artists)


# Merges and appends --------------------------------------------------------------

def merge_songs_insert_ignore(spark, root):
    """Songs loaded from early files, then a batch of the later files merged with
    insert-or-ignore; stored as a new table version."""
    songs = _songs(spark, root)
    early = songs.where(F.col("file_name") < F.lit(SONG_SPLIT_FILE))
    later = songs.where(~(F.col("file_name") < F.lit(SONG_SPLIT_FILE)))
    table = VersionedTable(spark, work_dir(spark, "songs_versions"))
    table.commit(catalog.dim_songs(early, "upsert"))
    merged = insert_ignore(table.read(), later, ["song_id"], catalog.record_order())
    table.commit(merged)
    return table.read()


def _user_batch(plays):
    """Each user's first names and gender, and last level, among the given plays."""
    return activity.user_first_last(plays).select(
        "user_id", F.col("first.first_name").alias("first_name"), F.col("first.last_name").alias("last_name"),
        F.col("first.gender").alias("gender"), F.col("last.level").alias("level"))


def merge_users_upsert(spark, root):
    """Users loaded from plays before a cut-off time, then the later plays merged:
    stored users keep names and take the batch's last level; new users are added."""
    log = _log(spark, root)
    cut = F.to_timestamp(F.lit(USER_SPLIT_TIME))
    ts = F.timestamp_millis(F.col("ts"))
    early, later = user_plays(log).where(ts < cut), user_plays(log).where(~(ts < cut))
    table = VersionedTable(spark, work_dir(spark, "users_versions"))
    table.commit(activity.dim_users(early, "upsert"))
    merged = upsert_columns(table.read(), _user_batch(later), ["user_id"], ["first_name", "last_name", "gender"], ["level"])
    table.commit(merged)
    return table.read()


def replace_session_items(spark, root):
    """The session-item table from early log files, then later rows applied by
    replacement; stored as a new table version."""
    extract = keyed.event_extract(_log(spark, root))
    early = extract.where(F.col("log_file") < F.lit(LOG_SPLIT_FILE))
    later = extract.where(~(F.col("log_file") < F.lit(LOG_SPLIT_FILE)))
    table = VersionedTable(spark, work_dir(spark, "session_item_versions"))
    table.commit(keyed.session_item_table(early))
    order = [*keyed.latest_first(), F.col("artist"), F.col("song"), F.col("length")]
    table.commit(upsert_rows(table.read(), later, ["sessionId", "itemInSession"], order))
    return table.read()


def songplay_dense_ids(spark, root):
    """Plays of the early log files numbered from 0, then the later plays appended
    with ids continuing from the stored table."""
    p = plays(_log(spark, root)).select("ts", "sessionId", "itemInSession", "log_file")
    order = [F.col(c) for c in ("ts", "sessionId", "itemInSession", "log_file")]
    out = work_dir(spark, "songplay_ids")
    first = p.where(F.col("log_file") < F.lit(LOG_SPLIT_FILE))
    write_parquet(dense_ids(first, "songplay_id", order, start=0), out)
    start = next_id(spark.read.parquet(out), "songplay_id")
    later = p.where(~(F.col("log_file") < F.lit(LOG_SPLIT_FILE)))
    write_parquet(dense_ids(later, "songplay_id", order, start=start), out, mode="append")
    return spark.read.parquet(out)


# Quality -------------------------------------------------------------------------

def _warehouse_tables(spark, root):
    paths = jobs.run_music_warehouse(spark, root, work_dir(spark, "music_warehouse"), gate=False)
    return {n: spark.read.parquet(p) for n, p in paths.items()}


def check_nonempty(spark, root):
    """Run the warehouse job with its gate: the stored report, or an error naming the
    first empty table."""
    out = work_dir(spark, "music_warehouse")
    jobs.run_music_warehouse(spark, root, out, gate=True)
    return spark.read.parquet(f"{out}/checks/nonempty")


def check_primary_key(spark, root):
    tables = _warehouse_tables(spark, root)
    keys = {"songplays": ["playid"], "users": ["userid"], "songs": ["song_id"], "artists": ["artist_id"],
            "time": ["start_time"]}
    return union_all(*[checks.check_primary_key(tables[n], k, n) for n, k in keys.items()])


def check_contract(spark, root):
    """The upsert star and the warehouse tables (named ``warehouse_...``) against their specs."""
    star, warehouse = _upsert_star(spark, root), _warehouse_tables(spark, root)
    return union_all(*[checks.check_contract(star[n], s) for n, s in specs.UPSERT.items()],
                     *[checks.check_contract(warehouse[n], replace(s, name=f"warehouse_{n}"))
                       for n, s in specs.WAREHOUSE.items()])


def check_warehouse_contract(spark, root):
    """Rows of each warehouse table that a database with the declared columns would reject."""
    tables = _warehouse_tables(spark, root)
    return union_all(*[checks.count_violations(tables[n], s) for n, s in specs.WAREHOUSE.items()])


def check_idempotent(spark, root):
    """Load songs, artists and users upsert-style, replay the same input under the
    same rules against the stored tables, and report rows added or removed."""
    song_files, log = _inputs(spark, root)
    out = work_dir(spark, "idempotent")
    stored = {}
    for name, df in (("songs", catalog.dim_songs(song_files, "upsert")),
                     ("artists", catalog.dim_artists(song_files, "upsert")),
                     ("users", activity.dim_users(log, "upsert"))):
        write_parquet(df, f"{out}/{name}")
        stored[name] = spark.read.parquet(f"{out}/{name}")
    artist_rows = song_files.select("artist_id", F.col("artist_name").alias("name"),
                                    F.col("artist_location").alias("location"),
                                    F.col("artist_latitude").alias("latitude"),
                                    F.col("artist_longitude").alias("longitude"), "file_name")
    replayed = {
        "songs": insert_ignore(stored["songs"], song_files, ["song_id"], catalog.record_order()),
        "artists": insert_ignore(stored["artists"], artist_rows, ["artist_id"],
                                 [F.col("file_name"), F.col("name"), F.col("location")]),
        "users": upsert_columns(
            stored["users"], _user_batch(user_plays(log)), ["user_id"], ["first_name", "last_name", "gender"], ["level"]),
    }
    return union_all(*[checks.check_idempotent(stored[n], replayed[n], n) for n in ("songs", "artists", "users")])
