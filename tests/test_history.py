"""Histories, closest songs, song layouts and reloads, on small rows made up for the tests."""

import datetime as dt
import json
from pathlib import Path

from starmart.plans.music import history, jobs, keyed, matching
from tests.rows import log_frame, log_row, song_frame, song_row

HOUR = 3_600_000


def test_a_user_who_returns_to_an_earlier_level_gets_a_new_version(spark):
    levels = ["free", "free", "paid", "free", "free"]
    rows = [log_row(ts=i * HOUR // 2, level=level) for i, level in enumerate(levels)]
    rows += [log_row(userId="2", gender=None), log_row(userId="2", gender=None), log_row(userId=""), log_row(page="Home")]
    found = history.user_versions(log_frame(spark, rows)).orderBy("user_id", "version").collect()
    assert [(r.user_id, r.version, r.level, r.plays) for r in found] == [
        (1, 1, "free", 2), (1, 2, "paid", 1), (1, 3, "free", 2), (2, 1, "free", 2)]
    assert [r.valid_to for r in found] == [found[1].valid_from, found[2].valid_from, None, None]


def test_only_the_last_write_of_a_key_is_not_replaced(spark):
    later = "log_data/2018/11/2018-11-05-events.json"
    rows = [log_row(artist="B", ts=5), log_row(artist="A", ts=5), log_row(artist="C", ts=1, log_file=later),
            log_row(artist="D", itemInSession=None), log_row(artist="")]
    found = history.session_item_writes(keyed.event_extract(log_frame(spark, rows))).orderBy("itemInSession", "write_no")
    assert [(r.artist, r.write_no, r.replaced) for r in found.collect()] == [
        ("D", 1, False), ("B", 1, True), ("A", 2, True), ("C", 3, False)]


def test_closest_song_within_a_second(spark):
    songs = song_frame(spark, [song_row(song_id="SO1", duration=100.0), song_row(song_id="SO2", duration=101.9),
                               song_row(song_id="SO0", duration=101.9)])
    rows = [log_row(itemInSession=i, artist=" BAND", song="tune ", length=length)
            for i, length in enumerate([100.0, 101.0, 101.5, 99.0, 98.9, None])]
    found = matching.closest_songs(log_frame(spark, rows), songs).orderBy("itemInSession").collect()
    assert [(r.song_id, r.seconds_off) for r in found] == [
        ("SO1", 0.0), ("SO0", 0.9), ("SO0", 0.4), ("SO1", 1.0), (None, None), (None, None)]


def test_the_song_meant_by_a_mistyped_title(spark):
    songs = song_frame(spark, [song_row(title="Yellow River", song_id="SO2"), song_row(title="Yellow Rivers", song_id="SO1"),
                               song_row(title="Yellow River", artist_name="Other", song_id="SO0")])
    heard = ["Yelow River", "Yelow River", "yellow  rivers ", "Yellow River", "Yellow", None]
    rows = [log_row(song=song, artist="Band " if song == heard[0] else "Band") for song in heard] + [log_row(song="Yelow River", artist="Nobody")]
    found = matching.misspelt_titles(log_frame(spark, rows), songs).orderBy("song").collect()
    assert [tuple(r) for r in found] == [("Yelow River", "Band ", 2, "Yellow River", "SO2", 1), ("yellow  rivers ", "Band", 1, "Yellow Rivers", "SO1", 1)]


def test_a_run_date_can_be_loaded_again(spark, scratch):
    days = [dt.date(2018, 11, 4), dt.date(2018, 11, 5)]
    folder = Path(scratch) / "log_data/2018/11"
    folder.mkdir(parents=True)

    def deliver(day, plays):
        event = dict(page="NextSong", song="Tune", artist="Band", length=100.4, ts=1541289601000, sessionId=1, userId="7")
        (folder / f"{day}-events.json").write_text("\n".join([json.dumps(event)] * plays))

    def loaded(dates):
        paths = jobs.backfill_music_warehouse(spark, scratch, song_frame(spark, [song_row()]), f"{scratch}/out", dates)
        rows = spark.read.parquet(paths["songplays"]).groupBy("run_date", "songid", "userid").count()
        return {r.run_date: (r.songid, r.userid, r["count"]) for r in rows.collect()}

    deliver(days[0], 2)
    deliver(days[1], 1)
    assert loaded(days) == {days[0]: ("SO1", 7, 2), days[1]: ("SO1", 7, 1)}
    deliver(days[0], 3)
    assert loaded(days[:1]) == {days[0]: ("SO1", 7, 3), days[1]: ("SO1", 7, 1)}
    # A new file without plays, or without any row, leaves none of the date's plays.
    (folder / f"{days[0]}-events.json").write_text('{"page": "Home", "userId": "7"}')
    assert loaded(days[:1]) == {days[1]: ("SO1", 7, 1)}
    assert spark.read.parquet(f"{scratch}/out/staging_events").where(f"run_date = '{days[0]}'").count() == 1
    deliver(days[0], 0)
    assert loaded(days[:1]) == {days[1]: ("SO1", 7, 1)}
    assert spark.read.parquet(f"{scratch}/out/staging_events").where(f"run_date = '{days[0]}'").count() == 0
