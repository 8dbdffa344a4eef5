"""Whole jobs end to end on small made-up inputs."""

import csv
import json
import os

import pytest

from starmart.plans.music import jobs
from starmart.quality.checks import QualityError
from starmart.sources import raw
from tests.rows import LOG_COLUMNS, SONG_COLUMNS, log_frame, log_row, song_frame, song_row

SONGS = [song_row(), song_row(song_id="SO2", title="Other", duration=50.5, year=1999,
                             file_name="song_data/B/C/D/TR2.json")]
LOG = [log_row(ts=1541289601000 + i * 997, artist="Band", song="Tune" if i % 2 else "Other",
               length=100.0 if i % 2 else 50.5, userId=str(1 + i % 3), sessionId=1 + i % 2, itemInSession=i,
               level="paid" if i % 3 else "free",
               log_file="log_data/2018/11/2018-11-04-events.json" if i < 6 else
               "log_data/2018/11/2018-11-05-events.json") for i in range(10)]


def write_inputs(spark, root):
    """The same made-up rows as JSON file trees and as Parquet tables."""
    for r in SONGS:
        rec = dict(zip(SONG_COLUMNS, r))
        path = f"{root}/{rec.pop('file_name')}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(json.dumps(rec) + "\n")
    for r in LOG:
        rec = dict(zip(LOG_COLUMNS, r))
        path = f"{root}/{rec.pop('log_file')}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a", encoding="utf-8") as fh:
            fh.write(json.dumps(rec) + "\n")
    song_frame(spark, SONGS).write.parquet(f"{root}/song_files.parquet")
    log_frame(spark, LOG).write.parquet(f"{root}/listen_log.parquet")


def rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


@pytest.mark.parametrize("runner", [jobs.run_music_star_upsert, jobs.run_music_warehouse, jobs.run_music_lake])
def test_json_trees_and_tables_give_the_same_star(spark, scratch, runner):
    write_inputs(spark, f"{scratch}/in")
    from_json = runner(spark, f"{scratch}/in", f"{scratch}/a", fmt="json")
    from_tables = runner(spark, f"{scratch}/in", f"{scratch}/b", fmt="tables")
    for name in ("songs", "artists", "users", "time", "songplays"):
        assert rows(spark, from_json[name]) == rows(spark, from_tables[name]), name
    assert len(rows(spark, from_json["songplays"])) == 10


def test_rerun_replaces_earlier_output(spark, scratch):
    write_inputs(spark, f"{scratch}/in")
    first = jobs.run_music_star_upsert(spark, f"{scratch}/in", f"{scratch}/out")
    again = jobs.run_music_star_upsert(spark, f"{scratch}/in", f"{scratch}/out")
    assert rows(spark, first["songplays"]) == rows(spark, again["songplays"])
    assert len(rows(spark, again["users"])) == 3


def test_warehouse_gate_writes_report_and_names_first_empty_table(spark, scratch):
    root = f"{scratch}/in"
    song_frame(spark, SONGS).write.parquet(f"{root}/song_files.parquet")
    log_frame(spark, [log_row(page="Home")]).write.parquet(f"{root}/listen_log.parquet")
    with pytest.raises(QualityError, match="table songplays is empty"):
        jobs.run_music_warehouse(spark, root, f"{scratch}/out")
    report = {r.table_name: r.passed for r in spark.read.parquet(f"{scratch}/out/checks/nonempty").collect()}
    assert report["staging_events"] and not report["songplays"] and not report["time"]


def test_keyed_job_counts_distinct_keys(spark, scratch):
    write_inputs(spark, f"{scratch}/in")
    counts = {r.table_name: r.row_count for r in jobs.run_keyed_tables(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert counts == {"session_item": 10, "user_session": 10, "song_listener": 6}
    extract = spark.read.option("header", True).csv(f"{scratch}/out/event_datafile")
    assert extract.count() == 10


def test_keyed_job_reads_a_folder_of_csv_files(spark, scratch):
    os.makedirs(f"{scratch}/in/event_data")
    records = [dict(zip(LOG_COLUMNS, r)) for r in LOG]
    for day in ("2018-11-04", "2018-11-05"):
        with open(f"{scratch}/in/event_data/{day}-events.csv", "w", encoding="utf-8", newline="") as fh:
            out = csv.DictWriter(fh, [c for c in LOG_COLUMNS if c not in ("log_file", "userAgent")], extrasaction="ignore")
            out.writeheader()
            out.writerows({**r, "song": f'{r["song"]}\n"live"'} for r in records if day in r["log_file"])
    counts = jobs.run_keyed_tables(spark, f"{scratch}/in", f"{scratch}/out", fmt="csv").collect()
    assert {r.table_name: r.row_count for r in counts} == {"session_item": 10, "user_session": 10, "song_listener": 6}
    stored = spark.read.parquet(f"{scratch}/out/song_listener")
    assert {r.song for r in stored.collect()} == {'Tune\n"live"', 'Other\n"live"'}


def test_keyed_job_parses_its_input_once(spark, scratch, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def read(session, root, fmt):
        def count(batches):
            for batch in batches:
                parsed.add(batch.num_rows)
                yield batch
        log = log_frame(session, [log_row(artist="Band", song="Tune", length=1.0, itemInSession=i) for i in range(5)])
        return log.mapInArrow(count, log.schema)

    monkeypatch.setattr(jobs, "read_log", read)
    counts = {r.table_name: r.row_count for r in jobs.run_keyed_tables(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert counts == {"session_item": 5, "user_session": 5, "song_listener": 1}
    assert parsed.value == 5
