"""Differences between tables and the clustered layout, on made-up rows."""

import random
from collections import Counter

import pytest

from starmart.plans.states.layouts import files_per_lookup, write_clustered
from starmart.quality.differences import table_differences


@pytest.mark.parametrize("groups", [1, 4096])
def test_rows_held_more_often_on_one_side(spark, groups):
    rng = random.Random(10)
    make = lambda n: [(rng.choice([None, 1, 2]), rng.choice(["a", "A", "a ", None]), rng.choice([None, 0.5])) for _ in range(n)]
    left, right = make(60), make(70)
    frame = lambda rows: spark.createDataFrame(rows, "n int, t string, side2 double")
    got = {tuple(r)[:3]: (r.side, r.surplus) for r in table_differences(frame(left), frame(right).select("t", "n", "side2"), groups=groups).collect()}
    surplus = Counter(left)
    surplus.subtract(right)
    assert got == {row: ("left" if n > 0 else "right", abs(n)) for row, n in surplus.items() if n}
    assert table_differences(frame(left), frame(left[::-1]), groups=groups).isEmpty()
    with pytest.raises(ValueError, match="different columns"):
        table_differences(frame(left), frame(left).drop("n"))


def test_lookups_by_every_column_skip_files(spark, scratch):
    rng = random.Random(11)
    states = ["CA"] * 9 + [f"S{i:02}" for i in range(20)]
    rows = [(i, rng.choice(states), f"P{int(rng.expovariate(0.1)):03}", rng.randint(1, 90)) for i in range(3000)]
    df = spark.createDataFrame(rows + rows[:9], "id int, state string, port string, day int")
    stored = write_clustered(df, f"{scratch}/rows", ["state", "port", "day"])
    sizes = [r["count"] for r in stored.groupBy("file").count().collect()]
    assert len(sizes) == 64 and max(sizes) - min(sizes) <= 1
    assert len(stored.inputFiles()) == 64
    found = {r.column_name: r for r in files_per_lookup(stored, ["state", "port", "day"]).collect()}
    for column, place in (("state", 1), ("port", 2), ("day", 3)):
        assert found[column].lookups == len({r[place] for r in rows}) and found[column].mean_files <= 0.6 * 64
    assert write_clustered(df.limit(5), f"{scratch}/few", ["state", "port", "day"]).select("file").distinct().count() == 5
    none = write_clustered(df.limit(0), f"{scratch}/none", ["state", "port", "day"])
    assert [tuple(r)[1:] for r in files_per_lookup(none, ["day"]).collect()] == [(0, 0, None)]
