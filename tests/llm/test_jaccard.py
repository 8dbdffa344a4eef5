"""The similarity join against all pairs; texts are made up for the test."""

import random
from itertools import combinations

import pytest

from starmart.llm.jaccard import near_duplicates


def text_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [text_set(text) if key is not None else set() for key, text in rows]
    for a, b in combinations(range(len(rows)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
            parent[top(a)] = top(b)
    groups = {}
    for i, (key, _) in enumerate(rows):
        groups.setdefault(top(i), []).append(key)
    return sorted(((key, len(text_set(text)), min(groups[top(i)]) if key is not None else None) for i, (key, text) in enumerate(rows)), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    out = []
    for length in (3, 5, 12, 60, 150, 400):
        base = rng.choices(words, k=length)
        for _ in range(25):  # chains of edits: neighbours are similar, ends are not
            if rng.random() < 0.5:
                base = [*base]
                base[rng.randrange(length)] = rng.choice(words)
            out.append(" ".join(base) + rng.choice(["", " \n", " tail"]))
    passage = " ".join(rng.choices(words, k=40))
    out += [f"{' '.join(rng.choices(words, k=30))} {passage}" for _ in range(40)]
    out += [None, "", " \t\n", "one", "ONE", "one two", "É x", "é x", " ".join(rng.choices(words, k=20_000))]
    rng.shuffle(out)
    return [*enumerate(out, 10), (11, out[1]), (12, "same id with another text"), (None, out[0]), (None, None)]


@pytest.mark.parametrize("limits", [{}, {"group_limit": 500}, {"max_common": 3}])
def test_components_equal_all_pairs(spark, rows, limits):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = near_duplicates(docs, **limits).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows)


def test_empty_table(spark):
    found = near_duplicates(spark.createDataFrame([], "doc_id long, text string"))
    assert found.columns == ["doc_id", "n_shingles", "component_id"] and found.count() == 0
