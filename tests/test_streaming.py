"""Incremental jobs: resumed runs equal the batch result; replays and late files change nothing."""

import gzip
import json
import os

from pyspark.sql import functions as F

from starmart.plans.music import activity
from starmart.plans.music.staging import stage_songs
from starmart.streaming.events import run_unique_events
from starmart.streaming.late_songs import ResolvedSongplays, run_resolved_songplays
from starmart.streaming.sessions import current_sessions, run_incremental_sessions, session_parts, sessions_from_parts
from starmart.streaming.songplays import run_incremental_songplays
from tests.rows import LOG_COLUMNS, SONG_COLUMNS, log_frame, log_row, song_frame, song_row


def deliver(folder, name, rows):
    """Write made-up log rows as one daily JSON file."""
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
        for r in rows:
            rec = dict(zip(LOG_COLUMNS, r))
            rec.pop("log_file")
            fh.write(json.dumps(rec) + "\n")


DAY1 = [log_row(ts=1541289601000 + i * 1000, artist="Band", song="Tune", length=100.0 + (i % 2) * 0.25,
                userId=str(1 + i % 3), level="paid" if i % 4 else "free", firstName=f"N{i}")
        for i in range(8)]
DAY2 = [log_row(ts=1541376001000 + i * 1000, artist="Band", song="Other", length=50.0, userId=str(1 + i % 2),
                level="free", sessionId=2) for i in range(5)]
LATE = [log_row(ts=1541289600000, artist="Band", song="Tune", length=100.0, userId="3", level="free",
                firstName="Early")]


def test_incremental_songplays_resumes_without_loss_or_repeats(spark, scratch):
    songs = song_frame(spark, [song_row(), song_row(song_id="SO2", file_name="song_data/B/x.json")])
    staged = stage_songs(songs)
    logs, out, ckpt = f"{scratch}/log_data", f"{scratch}/songplays", f"{scratch}/ckpt"
    deliver(f"{logs}/2018/11", "2018-11-04-events.json", DAY1)
    run_incremental_songplays(spark, logs, staged, out, ckpt, max_files_per_trigger=1)
    deliver(f"{logs}/2018/11", "2018-11-05-events.json", DAY2)
    deliver(f"{logs}/2018/11", "2018-11-06-events.json", LATE)
    run_incremental_songplays(spark, logs, staged, out, ckpt, max_files_per_trigger=1)
    run_incremental_songplays(spark, logs, staged, out, ckpt)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    batch = activity.warehouse_fact_from_raw(log_frame(spark, DAY1 + DAY2 + LATE), songs)
    assert got == sorted(tuple(r) for r in batch.collect())


def test_sessions_grow_and_join_with_late_files(spark, scratch):
    minute = 60_000
    at = lambda *minutes, **kw: [log_row(ts=1541289600000 + round(m * minute), **kw) for m in minutes]
    files = [at(100, 61, 31) + at(5, userId="") + at(3, userId="2", page="Home"), at(0, 130.001, 130.001), at(70.5, userId="2"), at(33, userId="2", sessionId=9)]
    batch = sorted(map(tuple, sessions_from_parts(session_parts(log_frame(spark, sum(files, [])))).collect()))
    assert [(r[0], r[3], r[4]) for r in batch] == [(1, 1, 1), (1, 2, 2), (1, 1, 1), (1, 2, 2), (2, 2, 1), (2, 1, 1)]
    for order in ([0, 1, 2, 3], [3, 1, 0, 2]):
        logs, out, ckpt = (f"{scratch}/{order[0]}/{name}" for name in ("log_data", "sessions", "ckpt"))
        for i in order:
            deliver(logs, f"{i}.json", files[i])
            if i % 2:
                run_incremental_sessions(spark, logs, out, ckpt, max_files_per_trigger=1)
        run_incremental_sessions(spark, logs, out, ckpt)
        assert sorted(map(tuple, current_sessions(spark, out).collect())) == batch


def test_plays_find_songs_that_come_later(spark, scratch):
    songs = [song_row(), song_row(song_id="SO2"), song_row(song_id="SO3", title="Other", duration=50.4)]
    logs, records, out, ckpt = (f"{scratch}/{name}" for name in ("log_data", "song_data", "songplays", "ckpt"))

    def add_song(i):
        os.makedirs(records, exist_ok=True)
        with open(f"{records}/{i}.json", "w", encoding="utf-8") as file:
            json.dump({k: v for k, v in zip(SONG_COLUMNS, songs[i], strict=True) if k != "file_name"}, file)

    def result(days, n):
        wanted = activity.warehouse_fact_from_raw(log_frame(spark, days), song_frame(spark, songs[:n]))
        got = ResolvedSongplays(spark, out).read()
        assert got.columns == wanted.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, wanted.collect()))

    os.makedirs(records)
    deliver(logs, "1.json", DAY1)
    run_resolved_songplays(spark, logs, records, out, ckpt)
    result(DAY1, 0)
    add_song(0)
    run_resolved_songplays(spark, logs, records, out, ckpt)
    result(DAY1, 1)
    add_song(1)
    add_song(2)
    deliver(logs, "2.json", DAY2 + DAY2[:1])
    deliver(logs, "3.json", LATE)
    run_resolved_songplays(spark, logs, records, out, ckpt, max_files_per_trigger=1)
    result(DAY1 + DAY2 + DAY2[:1] + LATE, 3)
    # A batch that is applied again, as after a failure, changes nothing.
    table = ResolvedSongplays(spark, out)
    last = table.open.latest_version()
    events, staged = table.plays.read().where(f"batch = {last}").drop("play_batch", "play", "batch"), table.songs.read().where(f"batch = {last}").drop("batch")
    again = events.select(F.struct("*").alias("event"), F.lit(None).cast(staged.schema).alias("song")).unionByName(
        staged.select(F.lit(None).cast(events.schema).alias("event"), F.struct("*").alias("song"))).checkpoint()
    table.apply(again, last)
    result(DAY1 + DAY2 + DAY2[:1] + LATE, 3)


def _compress(path):
    with open(path, "rb") as plain, gzip.open(f"{path}.gz", "wb") as packed:
        packed.write(plain.read())
    os.remove(path)


def test_songplays_come_from_compressed_files_too(spark, scratch):
    songs = song_frame(spark, [song_row()])
    deliver(f"{scratch}/logs", "1.json", DAY1)
    deliver(f"{scratch}/logs", "2.json", DAY2)
    _compress(f"{scratch}/logs/1.json")
    run_incremental_songplays(spark, f"{scratch}/logs", stage_songs(songs), f"{scratch}/out", f"{scratch}/ckpt")
    batch = activity.warehouse_fact_from_raw(log_frame(spark, DAY1 + DAY2), songs)
    assert sorted(map(str, spark.read.parquet(f"{scratch}/out").collect())) == sorted(map(str, batch.collect()))


def test_events_repeated_in_a_compressed_file_count_once(spark, scratch):
    deliver(f"{scratch}/logs", "1.json", DAY1)
    deliver(f"{scratch}/logs", "2.json", DAY1 + DAY2)
    _compress(f"{scratch}/logs/2.json")
    run_unique_events(spark, f"{scratch}/logs", f"{scratch}/out", f"{scratch}/ckpt")
    assert spark.read.parquet(f"{scratch}/out").count() == len(set(DAY1 + DAY2))
