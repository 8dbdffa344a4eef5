"""Where the music load styles agree and where they differ, on small made-up rows."""

from pyspark.sql import functions as F

from starmart.plans.music import activity, catalog, keyed, reports
from tests.rows import log_frame, log_row, song_frame, song_row


def test_song_and_artist_dimensions_by_style(spark):
    songs = song_frame(spark, [
        song_row(file_name="song_data/B/x.json", title="Late twin"),
        song_row(file_name="song_data/A/x.json", title="Tune", duration=100.4),
        song_row(song_id="SO2", file_name="song_data/C/y.json", artist_location="Rome", duration=200.5),
    ])
    upsert = {r.song_id: r.title for r in catalog.dim_songs(songs, "upsert").collect()}
    assert upsert == {"SO1": "Tune", "SO2": "Tune"}
    warehouse = catalog.dim_songs(songs, "warehouse").collect()
    assert len(warehouse) == 3 and {str(r.duration) for r in warehouse} == {"100", "201"}
    artists = catalog.dim_artists(songs, "upsert").collect()
    assert [(r.artist_id, r.location) for r in artists] == [("AR1", "")]
    assert catalog.dim_artists(songs, "warehouse").count() == 2


def test_users_first_names_last_level(spark):
    log = log_frame(spark, [
        log_row(ts=1, firstName="Ann", level="free"),
        log_row(ts=2, firstName="Anne", level="paid"),
        log_row(ts=3, page="Home", level="free"),
        log_row(ts=2, userId="", firstName=None, level="free"),
        log_row(ts=5, userId="2", page="Home"),
    ])
    upsert = [tuple(r) for r in activity.dim_users(log, "upsert").collect()]
    assert upsert == [(1, "Ann", "Lee", "F", "paid")]
    warehouse = sorted(tuple(r) for r in activity.dim_users(log, "warehouse").collect()
                       if r.userid is not None)
    assert warehouse == [(1, "Ann", "Lee", "F", "free"), (1, "Anne", "Lee", "F", "paid")]
    lake = activity.dim_users(log, "lake").collect()
    assert [(r.user_id, r.first_name, r.level) for r in lake] == [(1, "Ann", "free")]


def test_users_ties_take_smallest_level(spark):
    log = log_frame(spark, [log_row(ts=9, level="paid"), log_row(ts=9, level="free")])
    assert activity.dim_users(log, "upsert").first().level == "free"


def test_users_independent_of_partitioning(spark):
    rows = [log_row(ts=t, userId=str(t % 5), level="paid" if t % 3 else "free", firstName=f"n{t % 7}")
            for t in range(200)]
    log = log_frame(spark, rows)
    a = sorted(tuple(r) for r in activity.dim_users(log.repartition(1), "upsert").collect())
    b = sorted(tuple(r) for r in activity.dim_users(log.repartition(17), "upsert").collect())
    assert a == b


def test_fact_match_styles(spark):
    songs = song_frame(spark, [song_row(song_id="SO2"), song_row(song_id="SO1", file_name="song_data/B/y.json")])
    cat = catalog.song_catalog(catalog.dim_songs(songs, "upsert"), catalog.dim_artists(songs, "upsert"))
    log = log_frame(spark, [
        log_row(ts=1, artist="Band", song="Tune", length=100.0),
        log_row(ts=2, artist="Band", song="Tune", length=100.25),
        log_row(ts=3, artist="band", song="Tune", length=100.0),
    ])
    upsert = sorted((r.songplay_id, r.song_id) for r in activity.songplays_upsert(log, cat).collect())
    assert upsert == [(1, "SO1"), (2, None), (3, None)]
    lake = activity.songplays_lake(log, cat).collect()
    assert sorted((r.songplay_id, r.song_id) for r in lake) == [(0, "SO1"), (1, "SO2")]
    warehouse = activity.warehouse_fact_from_raw(log, songs).collect()
    # Rounded durations match both songs for two plays; the third play has no match.
    assert len(warehouse) == 5 and sum(r.songid is None for r in warehouse) == 1
    # Same session and second: fan-out rows share the hash key.
    assert len({r.playid for r in warehouse}) == 1


def test_time_dimensions(spark):
    sunday = 1541289601789
    log = log_frame(spark, [log_row(ts=sunday), log_row(ts=sunday, itemInSession=1), log_row(ts=sunday + 1000)])
    up = activity.dim_time(log, "upsert").orderBy("time_id").collect()
    assert [r.time_id for r in up] == [1, 2, 3] and up[0].weekday == 6
    lake = activity.dim_time(log, "lake").orderBy("time_id").collect()
    assert [r.time_id for r in lake] == [0, 1] and lake[0].weekday == 1
    fact = log.select(F.timestamp_seconds((F.col("ts") / 1000).cast("long")).alias("start_time"))
    wh = activity.dim_time(log, "warehouse", fact=fact).collect()
    assert wh[0].weekday == "0" and wh[0].month == "11"


def test_keyed_tables_last_arrival_wins_and_namesakes_stay(spark):
    log = log_frame(spark, [
        log_row(artist="A", song="S", sessionId=5, itemInSession=1, ts=10,
                log_file="log_data/2018/11/2018-11-05-events.json"),
        log_row(artist="B", song="S", sessionId=5, itemInSession=1, ts=1,
                log_file="log_data/2018/11/2018-11-06-events.json", userId="2"),
        log_row(artist="C", song="S", userId="3", firstName="Ann", lastName="Lee"),
        log_row(artist="C", song="S", userId="3", firstName="Ann", lastName="Lee", ts=20),
        log_row(artist="", song="S", userId="4"),
    ])
    extract = keyed.event_extract(log)
    items = {(r.sessionId, r.itemInSession): r.artist for r in keyed.session_item_table(extract).collect()}
    assert items[(5, 1)] == "B"
    listeners = keyed.listeners_of_song(extract, keyed.song_listener_table(extract), "S").collect()
    assert sorted(r.userId for r in listeners) == [1, 2, 3]


def test_reports(spark):
    log = log_frame(spark, [
        log_row(ts=0, level="free"), log_row(ts=60_000, level="paid"), log_row(ts=120_001, level="free"),
        log_row(ts=3_600_000, level="paid", page="Home"), log_row(ts=5, userId="2", level="free"),
    ])
    changes = [tuple(r) for r in reports.user_level_changes(log).collect()]
    assert changes == [(1, "free", "free", 2)]
    hours = {(r.hour, r.level): r.plays for r in reports.plays_by_hour_and_level(log).collect()}
    assert hours == {(0, "free"): 3, (0, "paid"): 1}
    summary = {r.user_id: (r.events, r.plays, r.seconds) for r in reports.session_summary(log).collect()}
    assert summary[1] == (4, 3, 3600.0)


def test_lookup_reads_one_bucket(spark):
    from starmart.plans.music import tables
    from tests.support import data_root
    df = tables.song_at_session_item(spark, data_root("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 1 out of" in text
    assert df.count() == 1


def test_pairs_of_songs_are_shuffled_without_their_texts(spark):
    # Made-up plays: two sessions share the songs A and B.
    rows = [("NextSong", u, 1, song, artist) for u, song, artist in
            [("1", "A", "x"), ("1", "B", "x"), ("1", "B", "x"), ("1", "a", "y"), ("2", "B", "x"), ("2", "A", "x"), ("3", "C", "z")]]
    found = reports.songs_played_together(spark.createDataFrame(rows, "page string, userId string, sessionId long, song string, artist string"))
    assert sorted(map(tuple, found.collect())) == [
        ("A", "x", 1, "B", "x", 2), ("A", "x", 2, "a", "y", 1), ("B", "x", 1, "A", "x", 2), ("B", "x", 2, "a", "y", 1),
        ("a", "y", 1, "A", "x", 1), ("a", "y", 2, "B", "x", 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [one#" in plan
    assert "struct(song" not in plan


def test_feedback_compares_log_rows_without_moving_unused_columns(spark):
    play = dict(song="Tune", artist="Band", ts=1000)
    rows = [log_row(**play), log_row(**play), log_row(**play, userAgent="other"), log_row(**play, location=None), log_row(ts=2000, page="Thumbs Up")]
    report = reports.song_feedback(log_frame(spark, rows))
    assert [tuple(r) for r in report.collect()] == [("Tune", "Band", 3, 1, 0, 0)]
    shuffles = [line for line in report._jdf.queryExecution().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("userAgent" in line for line in shuffles)
