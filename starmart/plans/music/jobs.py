"""Whole music jobs: raw inputs in, modelled tables out, then the quality gate.

Each job takes an input location (raw tables, or JSON file trees) and an output
location, replaces what an earlier run wrote there, and returns the paths of the
tables it wrote. Intermediate results are read back from the written tables, so
later steps start from stored data rather than recomputing the lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.music import activity, catalog, history, keyed, specs
from starmart.plans.music.inputs import read_inputs, read_log
from starmart.plans.music.staging import EVENT_FIELDS, RUN_PATH_TEMPLATE, STAGING_EVENTS, stage_events, stage_songs
from starmart.quality.checks import assert_nonempty, check_nonempty
from starmart.session import use_job_settings
from starmart.sinks.files import (
    drop_query_table,
    query_table_name,
    refresh_table,
    replace_partitions,
    reset_tables,
    write_csv,
    write_parquet,
    write_partitioned,
    write_query_table,
)
from starmart.sources.files import read_json_mapped, render_run_path


def _paths(output_root: str, names) -> dict[str, str]:
    root = output_root.rstrip("/")
    return {n: f"{root}/{n}" for n in names}


def _gate(spark: SparkSession, paths: dict[str, str], order, report_path: str) -> None:
    """Write the non-empty report of the stored tables, then fail naming the first
    empty one."""
    write_parquet(check_nonempty({n: spark.read.parquet(paths[n]) for n in order}), report_path)
    assert_nonempty(spark.read.parquet(report_path), order)


def run_music_star_upsert(spark: SparkSession, input_root: str, output_root: str,
                          fmt: str = "tables") -> dict[str, str]:
    """Upsert-style star: first record wins for songs and artists, users keep first
    names and last level, one time row per play, every play in the fact."""
    use_job_settings(spark)
    song_files, log = read_inputs(spark, input_root, fmt)
    paths = _paths(output_root, specs.UPSERT)
    reset_tables(spark, output_root, {n: s.schema for n, s in specs.UPSERT.items()})
    write_parquet(catalog.dim_songs(song_files, "upsert"), paths["songs"])
    write_parquet(catalog.dim_artists(song_files, "upsert"), paths["artists"])
    write_parquet(activity.dim_users(log, "upsert"), paths["users"])
    songs = spark.read.parquet(paths["songs"])
    artists = spark.read.parquet(paths["artists"])
    write_parquet(activity.songplays_upsert(log, catalog.song_catalog(songs, artists)), paths["songplays"])
    write_parquet(activity.time_from_songplays(spark.read.parquet(paths["songplays"])), paths["time"])
    _gate(spark, paths, list(specs.UPSERT), f"{output_root.rstrip('/')}/checks/nonempty")
    return paths


def run_music_star_as_of(spark: SparkSession, input_root: str, output_root: str, fmt: str = "tables") -> dict[str, str]:
    """Star with history: every version of each user, and plays that carry the version of their moment."""
    use_job_settings(spark)
    song_files, log = read_inputs(spark, input_root, fmt)
    paths = _paths(output_root, ("users", "songplays"))
    write_parquet(history.user_versions(log), paths["users"])
    songs = catalog.song_catalog(catalog.dim_songs(song_files, "upsert"), catalog.dim_artists(song_files, "upsert"))
    write_parquet(history.songplays_as_of(log, songs, spark.read.parquet(paths["users"])), paths["songplays"])
    return paths


def run_music_lake(spark: SparkSession, input_root: str, output_root: str, fmt: str = "tables") -> dict[str, str]:
    """Data-lake star as partitioned Parquet: songs by (year, artist_id), time and
    songplays by (year, month); plays without a catalog match are dropped."""
    use_job_settings(spark)
    song_files, log = read_inputs(spark, input_root, fmt)
    paths = _paths(output_root, ("songs", "artists", "users", "time", "songplays"))
    write_partitioned(catalog.dim_songs(song_files, "lake"), paths["songs"], ["year", "artist_id"], cluster=True)
    write_parquet(catalog.dim_artists(song_files, "lake"), paths["artists"])
    write_parquet(activity.dim_users(log, "lake"), paths["users"])
    write_partitioned(activity.dim_time(log, "lake"), paths["time"], ["year", "month"])
    # The catalog is recomputed from the song records (the choice of record per id
    # is deterministic) rather than re-listed from one folder per (year, artist).
    cat = catalog.song_catalog(catalog.dim_songs(song_files, "lake"), catalog.dim_artists(song_files, "lake"))
    fact = activity.songplays_lake(log, cat)
    write_partitioned(fact, paths["songplays"], ["year", "month"])
    return paths


def read_lake_songplays(spark: SparkSession, path: str) -> DataFrame:
    """Read the lake fact back with its declared types (partition values included)."""
    return spark.read.schema(
        "songplay_id bigint, start_time timestamp, user_id int, level string, song_id string, "
        "artist_id string, session_id bigint, location string, user_agent string, year int, month int"
    ).parquet(path)


def run_music_warehouse(spark: SparkSession, input_root: str, output_root: str, fmt: str = "tables",
                        gate: bool = True) -> dict[str, str]:
    """Scheduled warehouse load: stage events and songs, refresh the fact, then the
    four dimensions from staging and the fact, then fail on any empty table."""
    use_job_settings(spark)
    song_files, log = read_inputs(spark, input_root, fmt)
    paths = _paths(output_root, specs.WAREHOUSE_GATE_ORDER)
    refresh_table(stage_events(log), paths["staging_events"])
    refresh_table(stage_songs(song_files), paths["staging_songs"])
    events = spark.read.parquet(paths["staging_events"])
    staged_songs = spark.read.parquet(paths["staging_songs"])
    refresh_table(activity.songplays_warehouse(events, staged_songs), paths["songplays"])
    _refresh_warehouse_dimensions(events, staged_songs, spark.read.parquet(paths["songplays"]), paths)
    if gate:
        _gate(spark, paths, specs.WAREHOUSE_GATE_ORDER, f"{output_root.rstrip('/')}/checks/nonempty")
    return paths


def _refresh_warehouse_dimensions(events: DataFrame, staged_songs: DataFrame, fact: DataFrame,
                                  paths: dict[str, str]) -> None:
    plays = events.where("page = 'NextSong'")
    refresh_table(plays.selectExpr("userid", "firstname as first_name", "lastname as last_name", "gender",
                                   "level").distinct(), paths["users"])
    refresh_table(staged_songs.select(*catalog.SONG_COLUMNS).distinct(), paths["songs"])
    refresh_table(staged_songs.selectExpr("artist_id", "artist_name as name", "artist_location as location",
                                          "artist_latitude as latitude", "artist_longitude as longitude")
                  .distinct(), paths["artists"])
    refresh_table(activity.dim_time(events, "warehouse", fact=fact), paths["time"])


def backfill_music_warehouse(spark: SparkSession, log_root: str, song_files: DataFrame, output_root: str,
                             run_dates: Sequence[dt.date], template: str = RUN_PATH_TEMPLATE) -> dict[str, str]:
    """Load the log files of ``run_dates`` into the warehouse tables and fail on any empty table.

    Each date's file is the one that ``template`` names below ``log_root``; its name must hold
    the date as yyyy-MM-dd. Staged events and songplays are kept by run date, and only the
    given dates are replaced, in full, so any of them can be loaded again."""
    use_job_settings(spark)
    paths = _paths(output_root, specs.WAREHOUSE_GATE_ORDER)
    files = [f"{log_root.rstrip('/')}/{render_run_path(template, day)}" for day in run_dates]
    run_date = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), r".*(\d{4}-\d{2}-\d{2})", 1)).alias("run_date")
    json_paths = [f"$.{EVENT_FIELDS[f.name]}" for f in STAGING_EVENTS.fields]
    replace_partitions(read_json_mapped(spark, files, STAGING_EVENTS, json_paths=json_paths, extra=[run_date]),
                       paths["staging_events"], "run_date", run_dates)
    refresh_table(stage_songs(song_files), paths["staging_songs"])
    events, staged_songs = spark.read.parquet(paths["staging_events"]), spark.read.parquet(paths["staging_songs"])
    loaded = events.where(F.col("run_date").isin(list(run_dates)))
    # Kept between the join and the sort by date that the write needs, so that no task holds the rows of both.
    songplays = activity.songplays_warehouse(loaded, staged_songs, keep=("run_date",)).persist()
    replace_partitions(songplays, paths["songplays"], "run_date", run_dates)
    songplays.unpersist()
    _refresh_warehouse_dimensions(events, staged_songs, spark.read.parquet(paths["songplays"]), paths)
    _gate(spark, paths, specs.WAREHOUSE_GATE_ORDER, f"{output_root.rstrip('/')}/checks/nonempty")
    return paths


def run_keyed_tables(spark: SparkSession, input_root: str, output_root: str, fmt: str = "tables",
                     buckets: int | None = None) -> DataFrame:
    """Keyed music job: write the quoted CSV extract, recreate the three lookup
    tables empty, fill each laid out by its partition and clustering key, and
    return each table's row count. ``buckets`` defaults to the session's shuffle
    partition count, so bucket files grow with the cluster rather than the data."""
    use_job_settings(spark)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    log = read_log(spark, input_root, fmt)
    root = output_root.rstrip("/")
    extract = keyed.event_extract(log).persist(StorageLevel.DISK_ONLY)  # read and parsed once for the file and all tables
    write_csv(extract, f"{root}/event_datafile", header=True)
    counts = None
    for name, (part, clus, values) in keyed.TABLES.items():
        table = keyed.query_table(extract, name)
        table_name = query_table_name(name, f"{root}/{name}")
        spark.createDataFrame([], table.schema).write.mode("overwrite").parquet(f"{root}/{name}")
        write_query_table(table, table_name, f"{root}/{name}", part, clus, buckets)
        stored = spark.table(table_name)
        c = stored.groupBy().count().selectExpr(f"'{name}' as table_name", "count as row_count")
        counts = c if counts is None else counts.unionByName(c)
    extract.unpersist()
    return counts


def drop_keyed_tables(spark: SparkSession, output_root: str) -> None:
    """Remove the lookup tables of an earlier ``run_keyed_tables`` from the catalog. Their files stay."""
    for name in keyed.TABLES:
        drop_query_table(spark, name, f"{output_root.rstrip('/')}/{name}")
