"""Periodic runs against a search of all stretches. All texts are made up for the test."""

import random

import pytest

from starmart.llm.repeats import collapse_repeats


def runs_of(words):
    """Every run, by trying all periods: the least period of each stretch that none of its neighbours continues."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(6, 4 * period):
                found.setdefault((start, stop - start), period)
            start = max(start + 1, stop - period + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def made_up(rng):
    words = []
    while len(words) < rng.choice([5, 40, 200]):
        unit = rng.choices("abcde"[:rng.randint(1, 5)], k=rng.randint(1, 12))
        words += (unit * rng.randint(1, 9))[:rng.randint(1, 60)]
    return words


@pytest.mark.parametrize("tile_words", [1, 4096])
def test_runs_equal_those_of_a_full_search(spark, tile_words):
    rng = random.Random(1)
    odd = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "é é " * 7, "x\x0by\x0c" * 4, "a" * 5000]
    long = [" ".join(map(str, range(700))) + " " + " ".join(map(str, range(900))) * 5, "\n".join(["ha"] * 9000)]
    texts = [*odd, *long, *("\t ".join(made_up(rng)) for _ in range(400))]
    rows = [(i, t, 7, "clash") for i, t in enumerate(texts)] + [(11, long[1], 7, None), (None, "b b b b b b", 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, high long, runs string").repartition(5)
    got = collapse_repeats(docs, tile_words=tile_words).collect()
    assert len(got) == len(rows)
    for row in got:
        words = [w.decode() for w in ((texts[row.doc_id] if row.doc_id is not None else "b b b b b b") or "").encode().split()]
        if len(words) < 2000:
            wanted = runs_of(words)
        else:
            wanted = [(0, 1, 9000)] if row.doc_id == 11 else None
        if wanted is not None:
            assert [tuple(r) for r in row.runs] == wanted
        dropped = {i for start, period, length in map(tuple, row.runs) for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_periods_cross_tiles(spark):
    unit = [str(i) for i in range(700)]
    text = " ".join(["x", "y", *unit * 6, *unit[:5], "z"])
    got = collapse_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string"), tile_words=64).first()
    assert [tuple(r) for r in got.runs] == [(2, 700, 4205)]
    assert got.collapsed == " ".join(["x", "y", *unit, "z"])


def test_no_rows(spark):
    assert collapse_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
