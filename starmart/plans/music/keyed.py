"""Query-shaped lookup tables over the activity extract.

Each table holds one row per key and answers one question by key lookup, the
layout of a wide-column store: the partition key chooses the bucket, the
clustering key orders rows inside it. A later row (by log file, then event
time) replaces an earlier one with the same key, as an insert does there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import user_id
from starmart.operators.aggregate import dedupe_by_key
from starmart.plans.music.inputs import extract_rows
from starmart.session import use_job_settings

EXTRACT_COLUMNS = ("artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                   "location", "sessionId", "song", "userId")

def latest_first() -> list:
    """Arrival order, latest first: by log file, then event time."""
    return [F.col("log_file").desc(), F.col("ts").desc()]

# Table name -> (partition key, clustering key, value columns).
TABLES = {
    "session_item": (["sessionId"], ["itemInSession"], ["artist", "song", "length"]),
    "user_session": (["userId", "sessionId"], ["itemInSession"], ["artist", "song", "firstName", "lastName"]),
    "song_listener": (["song"], ["userId"], ["firstName", "lastName"]),
}


def event_extract(log: DataFrame) -> DataFrame:
    """Rows with a non-empty artist, narrowed to the eleven extract columns (userId as
    int) plus log_file and ts, which carry their arrival order."""
    return extract_rows(log).select(
        *[user_id(F.col(c)).alias(c) if c == "userId" else F.col(c) for c in EXTRACT_COLUMNS],
        "log_file", "ts",
    )


def query_table(extract: DataFrame, name: str) -> DataFrame:
    """Key-unique table ``name`` from the extract: the last arrival per key wins,
    remaining ties go to the smallest values."""
    part, clus, values = TABLES[name]
    keys = [*part, *clus]
    latest = dedupe_by_key(extract, keys, [*latest_first(), *[F.col(v).asc() for v in values]])
    return latest.select(*keys, *values)


def session_item_table(extract: DataFrame) -> DataFrame:
    return query_table(extract, "session_item")


def user_session_table(extract: DataFrame) -> DataFrame:
    return query_table(extract, "user_session")


def song_listener_table(extract: DataFrame) -> DataFrame:
    return query_table(extract, "song_listener")


def busiest(extract: DataFrame, keys: list[str], distinct: str | None = None) -> DataFrame:
    """One-row frame: the key with the most extract rows (or distinct ``distinct``
    values), ties to the smallest key. Used to pick a default lookup key from data."""
    measure = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    counted = extract.groupBy(*keys).agg(measure.alias("_n"))
    return counted.orderBy(F.col("_n").desc(), *[F.col(k).asc_nulls_last() for k in keys]).limit(1).drop("_n")


def lookup(table: DataFrame, key: dict) -> DataFrame:
    """Rows of ``table`` whose key columns equal the given literal values.

    Literal equality on the first partition-key column lets a bucketed table read
    a single bucket, if the table comes from a ``lookup_session``."""
    cond = F.lit(True)
    for column, value in key.items():
        cond = cond & (F.col(column) == F.lit(value))
    return table.where(cond)


def lookup_session(spark: SparkSession) -> SparkSession:
    """A session of its own for key lookups, in which scans of bucketed tables skip the other buckets."""
    session = use_job_settings(spark.newSession())
    session.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    return session


def _default_key(extract: DataFrame, keys: list[str], distinct: str | None = None) -> dict | None:
    row = busiest(extract, keys, distinct).first()
    return None if row is None else row.asDict()


def song_at_session_item(extract: DataFrame, table: DataFrame, session: int | None = None,
                         item: int | None = None) -> DataFrame:
    """Artist, song and length heard at (session, item); default key: the busiest pair."""
    if session is None or item is None:
        key = _default_key(extract, ["sessionId", "itemInSession"])
    else:
        key = {"sessionId": int(session), "itemInSession": int(item)}
    out = table.limit(0) if key is None else lookup(table, key)
    return out.select("sessionId", "itemInSession", "artist", "song", "length")


def user_session_playlist(extract: DataFrame, table: DataFrame, user: int | None = None,
                          session: int | None = None) -> DataFrame:
    """What a user played in a session, in item order; default key: the busiest pair."""
    if user is None or session is None:
        key = _default_key(extract.where(F.col("userId").isNotNull()), ["userId", "sessionId"])
    else:
        key = {"userId": int(user), "sessionId": int(session)}
    out = table.limit(0) if key is None else lookup(table, key)
    return out.select("itemInSession", "artist", "song", "firstName", "lastName").orderBy("itemInSession")


def listeners_of_song(extract: DataFrame, table: DataFrame, song: str | None = None) -> DataFrame:
    """Names of every user who listened to a title; default: the title with most listeners."""
    if song is None:
        key = _default_key(extract.where(F.col("song").isNotNull()), ["song"], distinct="userId")
    else:
        key = {"song": song}
    out = table.limit(0) if key is None else lookup(table, key)
    return out.select("userId", "firstName", "lastName")
