"""Texts with typing errors against a comparison of all pairs, on made-up words."""

import random

import pytest

from starmart.operators.similar import similar_texts


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_pairs_equal_those_of_all_comparisons(spark, edits):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abé ", k=rng.randint(0, 9)))
    left, right = [word() for _ in range(150)] + [None], [word() for _ in range(150)] + [None]
    frame = lambda rows: spark.createDataFrame([(r,) for r in rows], "any string")
    got = sorted(tuple(r) for r in similar_texts(frame(left), frame(right), edits).collect())
    assert got == sorted((a, b, distance(a, b)) for a in set(left) - {None} for b in set(right) - {None} if distance(a, b) <= edits)
