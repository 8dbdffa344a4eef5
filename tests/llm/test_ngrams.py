"""The n-gram trie against a dictionary model; Elias-Fano search against NumPy's."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import monotone, ngrams
from starmart.llm.monotone import Monotone

TEXTS = ["the cat sat on the mat", "the cat ran", "A cat sat\non the mat", "", None, "the dog sat on the cat the cat the cat",
         "the cat sat on the mat", "mat the the the cat é é É"]


@pytest.mark.parametrize("seed", range(6))
def test_search_finds_exactly_the_stored_numbers(seed):
    rng = np.random.default_rng(seed)
    values = np.unique(rng.integers(0, [5, 300, 10**5, 2**40, 2**62, 10**4][seed], size=[1, 50, 30_000, 5_000, 2_000, 9_000][seed]))
    if seed == 3:
        values = np.unique(np.concatenate([values, 2**39 + np.arange(4_000)]))  # one dense range
    sequence = Monotone(Monotone.encode(values))
    assert (sequence.values() == values).all()
    assert (sequence.find(values) == np.arange(len(values))).all()
    others = np.setdiff1d(np.concatenate([values + 1, values - 1, [0, 2**62 + 5]]), values)
    assert (sequence.find(others) == -1).all()


def test_coding_in_blocks_changes_nothing(monkeypatch):
    values = np.unique(np.random.default_rng(7).integers(0, 10**7, 5_000))
    whole = Monotone.encode(values)
    monkeypatch.setattr(monotone, "BLOCK", 64)
    assert all((part == whole[name]).all() for name, part in Monotone.encode(values).items())


def dictionary_scores(texts, trained, least=1):
    """The same model from plain counts, with exact instead of quantised shares."""
    split = lambda t: [w.decode() for w in (t or "").encode().lower().split()]
    grams = [Counter() for _ in range(4)]
    for text in trained:
        seq = ["", *split(text), ""]
        grams[1].update(seq[1:])
        grams[2].update(zip(seq, seq[1:]))
        grams[3].update(zip(seq, seq[1:], seq[2:]))
    total, size = sum(grams[1].values()), len(grams[1])
    steps = ngrams.steps(total)
    quantised = lambda share: steps[np.searchsorted(steps, share, side="right") - 1]

    def level(n, context, word, lower):
        if n == 3 and grams[2][context] < least:
            return lower
        following = {g[-1]: c for g, c in grams[n].items() if g[:-1] == context}
        shares = {w: quantised((c - 0.5) / sum(following.values())) for w, c in following.items() if c >= least}
        return shares.get(word, 0) + (1 - sum(shares.values())) * lower

    out = []
    for text in texts:
        seq, base, score = ["", *split(text), ""], 0.0, 0.0
        for at in range(1, len(seq)):
            chance = (grams[1][seq[at]] + 0.1) / (total + 0.1 * (size + 1))
            base += math.log10(chance)
            chance = level(2, (seq[at - 1],), seq[at], chance)
            if at > 1:
                chance = level(3, (seq[at - 2], seq[at - 1]), seq[at], chance)
            score += math.log10(chance)
        out.append((len(seq) - 1, sum(grams[1][w] > 0 for w in seq[1:]), total, base, score))
    return out


@pytest.mark.parametrize(("copies", "least", "shard_tokens"), [(3, 2, 8_000_000), (3, 2, 12), (3, 2, 3), (1, 2, 12), (1, 1, 8_000_000), (1, 1, 3)])
def test_scores_equal_a_dictionary_model(spark, copies, least, shard_tokens):
    trained = TEXTS * copies
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(trained)], "id int, text string").repartition(3)
    model = ngrams.train(docs, least=least, shard_tokens=shard_tokens)
    asked = [*TEXTS, "unseen words here", "the cat unseen the cat"]
    found = ngrams.score(spark.createDataFrame(list(enumerate(asked)), "id int, text string"), model).orderBy("id").collect()
    for row, wanted in zip(found, dictionary_scores(asked, trained, least), strict=True):
        assert tuple(row)[2:5] == wanted[:3]
        assert tuple(row)[5:] == pytest.approx(wanted[3:], abs=1e-9)


def test_a_single_occurrence_is_evidence(spark):
    model = ngrams.train(spark.createDataFrame([(1, "red green blue"), (2, "green red"), (3, "blue red")], "id int, text string"))
    asked = ["red green blue", "red blue green"]
    seen, unseen = ngrams.score(spark.createDataFrame(list(enumerate(asked)), "id int, text string"), model).orderBy("id").collect()
    assert seen.base_score == pytest.approx(unseen.base_score)
    assert seen.score > unseen.score + 0.5


def test_rare_successors_of_a_very_frequent_word_are_kept(spark):
    docs = spark.range(60).select(F.repeat(F.lit("a "), 100_000).alias("text")).union(spark.sql("SELECT 'a a b'"))
    model = ngrams.train(docs)
    # Pairs: start-a, a-a, a-b, a-end, b-end; as many runs of three.
    assert [int(level.starts[-1]) for level in model.levels] == [5, 5]


def test_no_training_text(spark):
    none = spark.createDataFrame([], "id int, text string")
    model = ngrams.train(none)
    row = ngrams.score(spark.createDataFrame([(1, "a b")], "id int, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert ngrams.score(none, model).count() == 0


def test_texts_of_several_slices_are_looked_up_together(monkeypatch):
    monkeypatch.setattr(ngrams, "SLICE", 8)
    column = pa.array(["a b a", None, "b c d e", "a"])
    (hashes, places, lengths), = ngrams.tokens(column)
    assert lengths.tolist() == [4, 1, 5, 2]
    assert len(hashes) == 6  # five words and the end
    monkeypatch.setattr(ngrams, "GROUP", 5)
    groups = list(ngrams.tokens(column))
    assert len(groups) > 1
    assert (np.concatenate([h[p] for h, p, _ in groups]) == hashes[places]).all()


def test_search_within_buckets_longer_than_a_word():
    values = np.concatenate([np.arange(0, 3_000, 3), [2**50]])  # all but the last share one bucket
    sequence = Monotone(Monotone.encode(values))
    assert sequence.find(np.arange(3_000)).tolist() == [i // 3 if i % 3 == 0 else -1 for i in range(3_000)]
    assert sequence.find(np.array([2**50, 2**50 + 1, -1])).tolist() == [1_000, -1, -1]
