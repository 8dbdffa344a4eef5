"""Candidate keys and joinable columns against a search of all sets and pairs, on made-up rows."""

import random
from itertools import combinations

import pytest

from starmart.quality.keys import candidate_keys, joinable_columns


def expected_keys(rows, names):
    rows = list(dict.fromkeys(rows))
    complete = [i for i in range(len(names)) if all(r[i] is not None for r in rows)]
    keys = []
    for size in range(len(complete) + 1):
        for some in combinations(complete, size):
            if len({tuple(r[i] for i in some) for r in rows}) == len(rows) and not any(set(k) <= set(some) for k in keys):
                keys.append(some)
    return sorted((",".join(names[i] for i in k), len(k)) for k in keys) or [(None, 0)]


@pytest.mark.parametrize("sample_rows", [5, 20_000])
def test_smallest_keys(spark, sample_rows):
    rng = random.Random(8)
    names = ["a", "b b", "c", "d", "e"]
    for values, n in [(2, 6), (3, 20), (6, 60), (40, 60)]:
        rows = [(rng.randrange(values), rng.choice("xyzXé "), float(rng.randrange(values)), str(rng.randrange(values)), rng.choice([None, 1])) for _ in range(n)]
        df = spark.createDataFrame(rows + rows[:3], "a int, `b b` string, c double, d string, e int")
        got = sorted((r.key_columns, r.column_count) for r in candidate_keys(df, "t", sample_rows).collect())
        assert got == expected_keys(rows, names)


def test_rows_that_differ_only_in_incomplete_columns_have_no_key(spark):
    df = spark.createDataFrame([(1, None), (1, 2)], "a int, b int")
    assert [tuple(r) for r in candidate_keys(df, "t").collect()] == [("t", None, 0)]


def test_shared_values_by_number_and_exact_text(spark):
    left = spark.createDataFrame([(1, "x", None), (2, "X ", None), (2, "1", None), (None, None, None)], "n int, t string, none string")
    right = spark.createDataFrame([(1.0, "x"), (2.0, "x"), (3.5, "1"), (-0.0, "X")], "d double, u string")
    got = sorted(tuple(r) for r in joinable_columns({"l": left, "r": right}).collect())
    assert got == [("l", "n", "r", "d", 2, 2, True), ("l", "t", "r", "u", 3, 2, False), ("r", "d", "l", "n", 4, 2, False), ("r", "u", "l", "t", 3, 2, False)]


def test_keys_are_exact_when_few_agreeing_pairs_are_compared(spark, monkeypatch):
    monkeypatch.setattr("starmart.quality.keys.PAIRS", 1)
    names = ["a", "b", "c", "d"]
    rows = [(i % 2, i // 2 % 3, i // 6 % 4, i % 5) for i in range(24)]
    df = spark.createDataFrame(rows + rows[:5], "a int, b int, c int, d int")
    assert sorted((r.key_columns, r.column_count) for r in candidate_keys(df, "t").collect()) == expected_keys(rows, names)
