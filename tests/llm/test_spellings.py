"""Spelling variants against a comparison of all words. All texts are made up for the test."""

import random
from collections import Counter

import pytest

from starmart.llm.spellings import count_words, group_spellings, word_runs


def near(a, b):
    """Whether one letter was added, left out or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] == b[:i] and a[i:] == b[i + 1:] or len(a) == len(b) and a[:i] == b[:i] and a[i + 1:] == b[i + 1:] for i in range(len(b)))


def expected(counts):
    rows, forms = {}, {}
    for word, n in counts.items():
        around = sorted((-counts[other], other) for other in counts if near(word, other))
        forms[word] = around[0][1] if around and -around[0][0] >= 5 * n else None
        rows[word] = [n, len(around)]
    found = []
    for word, (n, n_near) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.append((word, forms[word], root, n, n_near, counts[forms[word]] if forms[word] else None))
    return sorted(found)


@pytest.mark.parametrize("index_words", [40, 100_000])
def test_groups_equal_those_of_all_comparisons(spark, index_words):
    rng = random.Random(3)
    counts = {}
    while len(counts) < 500:
        word = "".join(rng.choices("abÿà", k=rng.randint(6, 9)))
        for _ in range(rng.randint(1, 4)):
            counts[word] = rng.choice([5, 6, 25, 30, 130, 700, 4000])
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "b", "×"]) + word[at + rng.randint(0, 1):]
            if len(word) < 6:
                break
    counts |= {"aaaaaa" + "b" * i: 5 ** (i + 1) for i in range(9)} | {"x" * 3000: 7, "x" * 3001: 70}
    got = group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3), index_words=index_words)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected(counts)


def test_words_of_odd_texts(spark):
    texts = [None, "", " 12", "Straße-Éclair éclair", "ÉCLAIR Éclair's", "naïveté_NAÏVETÉ", "tooshort " * 4, "exactly " * 5, "x" * 5 + "İstanbul"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    wanted = Counter(w for t in texts for w in word_runs(t or "") if len(w) >= 6)
    assert dict(map(tuple, count_words(docs, least=1).collect())) == wanted
    assert [r.word for r in count_words(docs).collect()] == ["exactly"]
    assert group_spellings(count_words(docs.limit(0))).count() == 0
