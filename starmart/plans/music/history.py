"""Earlier states of users and of keyed rows, which the modelled tables overwrite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import user_id
from starmart.functions.time import from_epoch_ms
from starmart.operators.asof import join_as_of
from starmart.operators.ids import dense_ids
from starmart.plans.music.activity import upsert_matches
from starmart.plans.music.inputs import user_plays

HOUR_MS = 3_600_000


def _number_runs(rows: DataFrame, value: str, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: the number, from 1, of the unbroken run of equal ``value`` a row is in."""
    window = Window.partitionBy(*keys).orderBy(*order)
    starts = (~F.col(value).eqNullSafe(F.lag(value).over(window))).cast("int")
    return rows.withColumn("_starts", starts).withColumn(name, F.sum("_starts").over(window)).drop("_starts")


def user_versions(log: DataFrame) -> DataFrame:
    """One row per unbroken run of a user's plays with the same names, gender and level.

    Runs are first found within an hour and then joined across hours, so the last window
    holds a few rows per user and hour, however much that user plays."""
    rows = user_plays(log).select(
        user_id(F.col("userId")).alias("user_id"), F.floor(F.col("ts") / HOUR_MS).alias("hour"),
        "ts", "sessionId", "itemInSession", F.struct("level", "firstName", "lastName", "gender").alias("who"))
    in_hour = _number_runs(rows, "who", ["user_id", "hour"], ["ts", "sessionId", "itemInSession", "who"], "run")
    parts = in_hour.groupBy("user_id", "hour", "run", "who").agg(
        F.min("ts").alias("ts"), F.count(F.lit(1)).alias("plays"))
    versions = _number_runs(parts, "who", ["user_id"], ["hour", "run"], "version") \
        .groupBy("user_id", "version", "who").agg(F.min("ts").alias("ts"), F.sum("plays").alias("plays"))
    start = from_epoch_ms(F.col("ts"))
    return versions.select(
        "user_id", F.col("version").cast("int").alias("version"),
        F.col("who.firstName").alias("first_name"), F.col("who.lastName").alias("last_name"), "who.gender", "who.level",
        start.alias("valid_from"),
        F.lead(start).over(Window.partitionBy("user_id").orderBy("version")).alias("valid_to"), "plays")


def songplays_as_of(log: DataFrame, catalog: DataFrame, versions: DataFrame) -> DataFrame:
    """Every play with its matched song ids and its user as they were when it began.

    ``versions`` are those of ``user_versions``. A play without a user has NULL in their columns."""
    plays = upsert_matches(log, catalog).select(
        from_epoch_ms(F.col("ts")).alias("start_time"), user_id(F.col("userId")).alias("user_id"), "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))
    found = join_as_of(plays, versions, ["user_id"], "start_time", "valid_from", F.col("version"), "user")
    return found.select(*plays.columns, F.col("user.version").alias("user_version"), "user.first_name", "user.last_name", "user.gender",
                        "user.level")


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    both = F.lit(True)
    for key in keys:
        both = both & left[key].eqNullSafe(right[f"_{key}"])
    return both


def session_item_writes(extract: DataFrame) -> DataFrame:
    """Every extract row as a numbered write to its (session, item) key; all but the last
    write of a key are marked as replaced.

    Rows are numbered over the whole extract in key and arrival order, and each key's first
    number is subtracted, so a key with very many writes is spread over tasks."""
    keys = ["sessionId", "itemInSession"]
    rows = extract.select(*keys, "log_file", "ts", F.col("userId").alias("user_id"), "artist", "song", "length")
    order = [*[F.col(c).asc() for c in (*keys, "log_file", "ts")],
             *[F.col(c).desc() for c in ("artist", "song", "length")], F.col("user_id").asc()]
    numbered = dense_ids(rows, "position", order, start=0)
    ends = numbered.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.min("position").alias("_first"), F.max("position").alias("_last"))
    return numbered.join(ends, _same(numbered, ends, keys)).select(
        *keys, (F.col("position") - F.col("_first") + 1).cast("int").alias("write_no"), "log_file", "ts", "user_id",
        "artist", "song", "length", (F.col("position") < F.col("_last")).alias("replaced"))
