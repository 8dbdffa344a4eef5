"""Readers and writers: JSON trees, CSV round trips, versioned tables, appends, layouts."""

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.music.inputs import read_inputs
from starmart.plans.music.staging import STAGING_EVENTS, stage_events
from starmart.sinks import files as sinks
from starmart.sources import files as sources


def write_lines(path, records):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        for r in records:
            fh.write(json.dumps(r) + "\n")


def test_json_trees_read_with_declared_types_and_paths(spark, scratch):
    # Made-up song and log records in the file layouts the jobs receive.
    write_lines(f"{scratch}/song_data/A/B/C/TRAAA1.json", [{
        "num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
        "artist_location": "", "artist_name": "Ann", "song_id": "SO1", "title": "T, \"q\"",
        "duration": 152.92036, "year": 0}])
    write_lines(f"{scratch}/log_data/2018/11/2018-11-04-events.json", [
        {"artist": "Ann", "auth": "Logged In", "firstName": "Bo", "gender": "F", "itemInSession": 0,
         "lastName": "Li", "length": 152.92036, "level": "free", "location": "X, ST", "method": "PUT",
         "page": "NextSong", "registration": 1.54e12, "sessionId": 7, "song": "T, \"q\"", "status": 200,
         "ts": 1541289601000, "userAgent": "ua", "userId": "39"},
        {"artist": None, "auth": "Logged Out", "firstName": None, "gender": None, "itemInSession": 1,
         "lastName": None, "length": None, "level": "free", "location": None, "method": "GET",
         "page": "Home", "registration": None, "sessionId": 7, "song": None, "status": 200,
         "ts": 1541289602000, "userAgent": None, "userId": ""}])
    songs, log = read_inputs(spark, scratch, "json")
    song = songs.first()
    assert song.file_name == "song_data/A/B/C/TRAAA1.json" and song.title == 'T, "q"' and song.year == 0
    rows = sorted(log.collect(), key=lambda r: r.ts)
    assert rows[0].log_file == "log_data/2018/11/2018-11-04-events.json"
    assert rows[0].sessionId == 7 and rows[0].userId == "39"
    staged = sorted(stage_events(log).collect(), key=lambda r: r.ts)
    assert [r.userid for r in staged] == [39, None]
    assert str(staged[0].length) == "153"


def test_json_mapped_by_name_and_by_paths(spark, scratch):
    write_lines(f"{scratch}/events/a.json", [{"userId": "39", "ts": 5}, {"userId": "", "ts": 6}])
    target = T.StructType([T.StructField("userid", T.IntegerType()), T.StructField("ts", T.LongType())])
    by_name = sources.read_json_mapped(spark, f"{scratch}/events", target, {"userid": "userId"})
    assert sorted(((r.ts, r.userid) for r in by_name.collect())) == [(5, 39), (6, None)]
    by_path = sources.read_json_mapped(spark, f"{scratch}/events", target, json_paths=["$.userId", "$.ts"])
    assert sorted(((r.ts, r.userid) for r in by_path.collect())) == [(5, 39), (6, None)]


def test_csv_round_trip_keeps_commas_quotes_accents_and_spaces(spark, scratch):
    df = spark.createDataFrame([("a, b", 'say "hi"', "Ĝeorge ", 1.5)], "x string, y string, z string, n double")
    sinks.write_csv(df, f"{scratch}/out", header=True)
    back = spark.read.option("header", True).option("escape", '"').schema(df.schema).csv(f"{scratch}/out")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]
    text = open([f"{scratch}/out/{p}" for p in os.listdir(f"{scratch}/out") if p.startswith("part-")][0]).read()
    assert text.splitlines()[0] == '"x","y","z","n"'


def test_csv_text_reader_maps_null_tokens(spark, scratch):
    os.makedirs(f"{scratch}/c")
    with open(f"{scratch}/c/a.csv", "w") as fh:
        fh.write('City;Count\n"Hill, The";NA\nRome;\n')
    default = sources.read_csv_text(spark, f"{scratch}/c", sep=";")
    assert [tuple(r) for r in default.collect()] == [("Hill, The", "NA"), ("Rome", None)]
    tokens = sources.read_csv_text(spark, f"{scratch}/c", sep=";", null_tokens=("", "NA"))
    assert [tuple(r) for r in tokens.collect()] == [("Hill, The", None), ("Rome", None)]
    assert sources.snake_case("Foreign-born") == "foreign_born"
    assert sources.snake_case("Median Age") == "median_age"


def test_stage_csv_fails_on_malformed_row(spark, scratch):
    os.makedirs(f"{scratch}/s")
    with open(f"{scratch}/s/a.csv", "w") as fh:
        fh.write("x,1.5\ny,notanumber\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("k", T.StringType()),
                           T.StructField("v", T.DoubleType())])
    import pytest
    with pytest.raises(Exception):
        sources.stage_csv(spark, f"{scratch}/s", schema, id_column="id").collect()


def test_append_aligns_by_name_and_repeats(spark, scratch):
    path = f"{scratch}/staging"
    sinks.reset_tables(spark, scratch, {"staging": STAGING_EVENTS})
    batch = spark.createDataFrame([(5, "NextSong")], "ts bigint, page string")
    sinks.append_rows(batch, path, STAGING_EVENTS)
    sinks.append_rows(batch, path, STAGING_EVENTS)
    back = spark.read.parquet(path)
    assert back.columns == STAGING_EVENTS.fieldNames()
    assert back.count() == 2 and back.where(F.col("artist").isNull()).count() == 2


def test_create_table_as_skips_existing(spark, scratch):
    sinks.create_table_as(spark.createDataFrame([(1,)], "a int"), f"{scratch}/d", if_not_exists=True)
    sinks.create_table_as(spark.createDataFrame([(2,)], "a int"), f"{scratch}/d", if_not_exists=True)
    assert [r.a for r in spark.read.parquet(f"{scratch}/d").collect()] == [1]


def test_query_table_is_bucketed_and_prunes_on_lookup(spark, scratch):
    df = spark.createDataFrame([(s, i, f"a{s}-{i}") for s in range(20) for i in range(3)],
                               "sessionId bigint, itemInSession int, artist string")
    sinks.write_query_table(df, "probe_session_item", f"{scratch}/qt", ["sessionId"], ["itemInSession"], 4)
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    lookup = spark.table("probe_session_item").where("sessionId = 7")
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 1 out of 4" in plan
    assert sorted(r.itemInSession for r in lookup.collect()) == [0, 1, 2]


def test_run_slice_reads_only_the_run_dates_file(spark, scratch):
    import datetime as dt
    write_lines(f"{scratch}/log_data/2018/11/2018-11-15-events.json", [{"ts": 1}, {"ts": 2}])
    write_lines(f"{scratch}/log_data/2018/11/2018-11-16-events.json", [{"ts": 3}])
    schema = T.StructType([T.StructField("ts", T.LongType()), T.StructField("log_file", T.StringType())])
    df = sources.read_run_slice(spark, scratch, "log_data/{year}/{month:02d}/{date}-events.json",
                                dt.date(2018, 11, 15), schema, "log_file")
    assert sorted((r.ts, r.log_file) for r in df.collect()) == [
        (1, "log_data/2018/11/2018-11-15-events.json"), (2, "log_data/2018/11/2018-11-15-events.json")]


def test_many_folders_hold_one_file_each_and_read_back(spark, scratch):
    rows = [("AR1", 0, "a", 1.5), ("AR1", 0, "b", None), ("A/R:2%", 1999, None, 2.0), ("", None, "c", 3.0), ("é {x}", 7, "d", 4.0)]
    df = spark.createDataFrame(rows, "artist string, year int, title string, length double")
    spark.createDataFrame([("old", 1, "x", 0.0)], df.schema).write.partitionBy("year", "artist").parquet(f"{scratch}/t")
    sinks.write_partitioned(df, f"{scratch}/t", ["year", "artist"], cluster=True)
    back = spark.read.schema(df.schema).parquet(f"{scratch}/t").select(df.columns)
    # Empty text in a folder's name stands for NULL.
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(repr((a or None, *rest)) for a, *rest in rows)
    found = [names for folder, folders, names in os.walk(f"{scratch}/t") if not folders]
    assert [len(names) for names in found] == [1, 1, 1, 1]  # no checksum files either
    sinks.write_partitioned(df, f"{scratch}/t", ["year", "artist"], mode="append", cluster=True)
    assert spark.read.schema(df.schema).parquet(f"{scratch}/t").count() == 2 * len(rows)


def test_fields_of_a_json_record_are_read_in_one_pass(spark, scratch):
    write_lines(f"{scratch}/events/a.json", [{"userId": "39", "ts": 5, "at": {"x": 1.5}}, {"ts": None, "at": [1]}])
    target = T.StructType([T.StructField("userid", T.IntegerType()), T.StructField("ts", T.LongType()), T.StructField("at", T.StringType())])
    got = sources.read_json_mapped(spark, f"{scratch}/events", target, json_paths=["$.userId", "$.ts", "$.at"], extra=[F.lit(7).alias("n")])
    assert {tuple(r) for r in got.collect()} == {(7, 39, 5, '{"x":1.5}'), (7, None, None, "[1]")}
    assert "get_json_object" not in got._jdf.queryExecution().toString()
    nested = T.StructType([T.StructField("x", T.DoubleType())])
    assert {r.x for r in sources.read_json_mapped(spark, f"{scratch}/events", nested, json_paths=["$.at.x"]).collect()} == {1.5, None}


def test_replacing_partitions_runs_one_job_and_empties_values_without_rows(spark, scratch):
    path = f"{scratch}/by_day"

    def replace(rows, values):
        group = f"replace {rows}"
        spark.sparkContext.setJobGroup(group, group)
        sinks.replace_partitions(spark.createDataFrame(rows, "n int, day string"), path, "day", values)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    def stored():
        return {(r.n, r.day) for r in spark.read.schema("n int, day string").parquet(path).collect()}

    assert replace([(1, "a"), (2, "b/c"), (2, "b/c"), (3, None)], ["a", "b/c", None]) == 1
    assert stored() == {(1, "a"), (2, "b/c"), (3, None)}
    replace([(4, "a")], ["a", "b/c"])
    assert stored() == {(4, "a"), (3, None)}
    replace([], ["a"])
    assert stored() == {(3, None)}
