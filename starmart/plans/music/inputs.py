"""Raw music inputs and the row sets every model starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import is_nonempty
from starmart.sources import files, raw

PLAY_PAGE = "NextSong"

# Arrival order of log rows: the file that delivered them, then event time.
# Event order: time, then session and item.
EVENT_ORDER = ("ts", "sessionId", "itemInSession")


def read_inputs(spark: SparkSession, input_root: str, fmt: str = "tables") -> tuple[DataFrame, DataFrame]:
    """(song_files, listen_log) with declared column types.

    ``fmt="tables"`` reads ``<root>/song_files.parquet`` and
    ``<root>/listen_log.parquet``; ``fmt="json"`` reads the file trees
    ``<root>/song_data/**.json`` (one song per file) and
    ``<root>/log_data/**.json`` (one file per day), keeping each row's file path.
    """
    if fmt == "tables":
        return raw.load(spark, input_root, "song_files"), raw.load(spark, input_root, "listen_log")
    if fmt != "json":
        raise ValueError("fmt must be 'tables' or 'json'")
    root = input_root.rstrip("/")
    song_text = files.text_schema([f.name for f in raw.SONG_FILES.fields])
    log_text = files.text_schema([f.name for f in raw.LISTEN_LOG.fields])
    songs = files.read_json_tree(spark, f"{root}/song_data", song_text, "file_name", path_parts=5)
    log = files.read_json_tree(spark, f"{root}/log_data", log_text, "log_file", path_parts=4)
    return files.cast_fields(songs, raw.SONG_FILES), files.cast_fields(log, raw.LISTEN_LOG)


def read_log(spark: SparkSession, input_root: str, fmt: str = "tables") -> DataFrame:
    """The activity log alone, for jobs that need no songs.

    Besides the forms of ``read_inputs``, ``fmt="csv"`` reads ``<root>/event_data/**.csv``
    (one file per day, each with a header). Columns that the files lack are NULL; times
    may be in scientific notation, as spreadsheets export them.
    """
    if fmt != "csv":
        return read_inputs(spark, input_root, fmt)[1]
    text = files.read_csv_dir(spark, f"{input_root.rstrip('/')}/event_data", "log_file", path_parts=2)
    ts = F.coalesce(F.col("ts").try_cast("bigint"), F.col("ts").try_cast("double").cast("bigint"))
    absent = {f.name: F.lit(None).cast("string") for f in raw.LISTEN_LOG.fields if f.name not in text.columns}
    return files.cast_fields(text.withColumns({"ts": ts, **absent}), raw.LISTEN_LOG)


def plays(log: DataFrame) -> DataFrame:
    """Log rows that are song plays, repeats included."""
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


def user_plays(log: DataFrame) -> DataFrame:
    """Plays by a logged-in user (non-empty userId)."""
    return plays(log).where(is_nonempty(F.col("userId")))


def extract_rows(log: DataFrame) -> DataFrame:
    """Log rows with a non-empty artist: the rows the keyed tables are built from."""
    return log.where(is_nonempty(F.col("artist")))
