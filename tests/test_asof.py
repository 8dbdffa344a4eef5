"""The as-of join against a search of all states, on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from starmart.operators.asof import join_as_of


def test_latest_state_at_each_moment(spark):
    rng = random.Random(5)
    moment = lambda: dt.datetime(2020, 1, 1) + dt.timedelta(hours=rng.randint(0, 400))
    states = [(rng.choice(["a", "b", "c", None]), moment(), rng.randint(1, 5), i) for i in range(120)] + [("a", None, 1, 998)]
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), moment() if i % 50 else None, "kept") for i in range(600)]
    known = spark.createDataFrame(states, "key string, since timestamp, version int, number int")
    asked = spark.createDataFrame([*rows, rows[1]], "id int, key string, at timestamp, version string")
    got = join_as_of(asked, known, ["key"], "at", "since", F.struct("version", "number"), "found").collect()
    assert len(got) == len(rows) + 1 and {r.version for r in got} == {"kept"}
    for row in got:
        before = [s for s in states if row.key is not None and row.at and s[0] == row.key and s[1] and s[1] <= row.at]
        assert (tuple(row.found) if row.found else None) == max(before, key=lambda s: s[1:], default=None)
