"""Generic operators: joins, merges, dense ids, change counting, presence flags."""

from pyspark.sql import functions as F

from starmart.operators import aggregate, ids, joins, ordering


def test_three_match_styles(spark):
    # One play with two matching songs, two plays with none.
    events = spark.createDataFrame([(1, "t", "a", 1.0), (2, "x", "a", 1.0), (3, "t", "a", 2.0)],
                                   "id int, song string, artist string, length double")
    catalog = spark.createDataFrame([("S2", "t", "a", 1.0), ("S1", "t", "a", 1.0)],
                                    "song_id string, title string, artist_name string, duration double")
    pairs = [("song", "title"), ("artist", "artist_name"), ("length", "duration")]
    assert joins.match_inner(events, catalog, pairs).count() == 2
    assert joins.match_left(events, catalog, pairs).count() == 4
    first = joins.lookup_first(events, catalog, pairs, [F.col("song_id")])
    assert sorted((r.id, r.song_id) for r in first.collect()) == [(1, "S1"), (2, None), (3, None)]


def test_conform_and_translate(spark):
    df = spark.createDataFrame([("CA",), ("NY",), (None,)], "k string")
    other = spark.createDataFrame([("CA",), ("CA",), (None,)], "c string")
    assert [r.k for r in joins.conform_keys(df, "k", (other, "c")).collect()] == ["CA"]
    bridge = spark.createDataFrame([("Ohio", "OH"), ("Ohio", "OH"), ("Iowa", "IA")], "state string, code string")
    named = spark.createDataFrame([("Ohio", 1.0)], "name string, v double")
    out = joins.translate_key(named, bridge, "state", "code", df_col="name").collect()
    assert [(r.code, r.v) for r in out] == [("OH", 1.0)]


def test_dense_ids_have_no_gaps_and_follow_order(spark):
    rows = [(i % 97, (i * 7919) % 1000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(13)
    out = ids.dense_ids(df, "id", [F.col("a"), F.col("b"), F.col("c")], start=5, partitions=7).collect()
    got = sorted((r.id, r.a, r.b, r.c) for r in out)
    assert [g[0] for g in got] == list(range(5, 3005))
    assert [g[1:] for g in got] == sorted(r for r in rows)


def test_dense_ids_continue_after_stored_rows(spark):
    first = ids.dense_ids(spark.range(10).withColumnRenamed("id", "k"), "n", [F.col("k")])
    start = ids.next_id(first, "n")
    more = ids.dense_ids(spark.range(10, 15).withColumnRenamed("id", "k"), "n", [F.col("k")], start=start)
    both = sorted((r.n, r.k) for r in first.unionByName(more).collect())
    assert both == [(i, i) for i in range(15)]


def test_dense_ids_on_empty_input(spark):
    empty = spark.createDataFrame([], "k int")
    assert ids.dense_ids(empty, "n", [F.col("k")]).count() == 0
    assert ids.next_id(empty.withColumn("n", F.lit(1)), "n") == 0


def test_count_changes_across_slices_equals_plain_lag(spark):
    # Levels alternate at irregular times so changes fall inside and across slices.
    rows = [(1, t, "paid" if (t // 3) % 2 else "free") for t in range(0, 50)] + \
           [(2, t, "free") for t in range(0, 10)] + [(3, 5, "free"), (3, 5, "paid")]
    df = spark.createDataFrame(rows, "u int, t int, level string")
    out = aggregate.count_changes(df, "u", ["t", "level"], "level", F.floor(F.col("t") / 7)).collect()
    got = {r.u: (r.changes, r.first_value, r.last_value) for r in out}
    expected = {}
    for u in (1, 2, 3):
        seq = [lv for uu, t, lv in sorted(rows, key=lambda x: (x[0], x[1], x[2])) if uu == u]
        expected[u] = (sum(1 for a, b in zip(seq, seq[1:]) if a != b), seq[0], seq[-1])
    assert got == expected


def test_dedupe_by_key_is_skew_safe_in_plan(spark):
    df = spark.createDataFrame([(1, 2, "a")], "k int, o int, v string")
    plan = aggregate.dedupe_by_key(df, ["k"], [F.col("o")])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_presence_flags_and_key_difference(spark):
    a = spark.createDataFrame([("CA",), ("NY",)], "c string")
    b = spark.createDataFrame([("CA",), ("TX",)], "c string")
    flags = {r.code: (r.in_a, r.in_b) for r in ordering.presence_flags({"a": a, "b": b}).collect()}
    assert flags == {"CA": (True, True), "NY": (True, False), "TX": (False, True)}
    diff = sorted(tuple(r) for r in ordering.key_difference(a, b, "c", "c").collect())
    assert diff == [("NY", "left"), ("TX", "right")]


def test_pivots(spark):
    df = spark.createDataFrame([("x", "A", "1"), ("x", "A", "3"), ("x", "B", "5"), ("y", "A", "7")],
                               "k string, c string, v string")
    wide = {r.k: (r.a, r.b) for r in aggregate.pivot_mean(df, ["k"], "c", "v", {"A": "a", "B": "b"}).collect()}
    assert wide == {"x": (2.0, 5.0), "y": (7.0, None)}
    full = aggregate.pivot_complete(df, ["k"], "c", F.count("v"), {"A": "a", "B": "b"}).collect()
    assert [r.k for r in full] == ["x"]


def test_top_k_and_preview(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(20)], "i int, g int")
    top = ordering.top_k(df, 3, [F.col("g").desc(), F.col("i")]).orderBy("rank").collect()
    assert [(r.rank, r.i) for r in top] == [(1, 4), (2, 9), (3, 14)]
    assert [r.i for r in ordering.preview(df, 2, [F.col("i").desc()]).collect()] == [19, 18]


def test_dense_ids_spread_a_huge_group_of_copies(spark):
    copies = spark.createDataFrame([(1, "same")] * 4000 + [(2, "other")], "k int, v string")
    numbered = ids.dense_ids(copies, "n", [F.col("k"), F.col("v")], partitions=8)
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 4000
    assert sorted(r.n for r in numbered.collect()) == list(range(4001))


def test_salted_match_equals_plain_match(spark):
    events = spark.createDataFrame([(i, "t" if i % 3 else "u", float(i % 2)) for i in range(300)] + [(999, None, 0.0)],
                                   "id int, song string, length double")
    catalog = spark.createDataFrame([("S1", "t", 0.0), ("S2", "t", 0.0), ("S3", "u", 1.0)],
                                    "song_id string, title string, duration double")
    pairs = [("song", "title"), ("length", "duration")]
    plain = sorted(tuple(r) for r in joins.match_left(events, catalog, pairs).collect())
    salted = joins.salted_match_left(events, catalog, pairs, ["id"], 7)
    assert salted.columns == joins.match_left(events, catalog, pairs).columns
    assert sorted(tuple(r) for r in salted.collect()) == plain
