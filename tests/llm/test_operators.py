"""Corpus operators against brute force, exact round trips and held-out rows. All texts are made up for the test."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import decontaminate, language, lattice, lines, packing, shard, toxicity, warc

ODD = [None, "", " \t\n", "\n\n", "x", "É é\nthe end", "the end \n\nTHE END", "a  b\n c ", "<|endoftext|> a's 12 b"]


def text_table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_common_lines_go_everywhere(spark):
    rng = random.Random(1)
    texts = [*ODD, *("\n".join(rng.choices(["the end", " The End\t", "É", "é", "", "one", "two", f"only {i}"], k=6)) for i in range(60))]
    strip = " \t\n\x0b\x0c\r"
    key = lambda line: line.strip(strip).encode().lower().decode()
    found = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    got = lines.drop_common_lines(text_table(spark, texts), min_docs=20).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        before = (text or "").split("\n")
        kept = [x for x in before if not key(x) or found[key(x)] < 20]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(before), len(before) - len(kept))
    assert lines.drop_common_lines(text_table(spark, ["a"]).limit(0)).count() == 0
    clash = lines.drop_common_lines(text_table(spark, ["a\nb"]).withColumn("n_lines", F.lit("replaced")), min_docs=2).first()
    assert clash.asDict() == {"doc_id": 0, "text": "a\nb", "n_lines": 2, "n_dropped": 0}


def test_runs_gather_in_levels_and_merge_without_a_shuffle(spark):
    rng = random.Random(8)
    batches = [[rng.choice([rng.randrange(5), rng.randrange(400)]) for _ in range(120)] for _ in range(11)]
    runs = lines.LineRuns(spark, min_docs=12)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    keys = lambda batch: spark.createDataFrame([(key, -key) for key in batch], "high long, low long")
    try:
        for batch in batches:
            runs.add(keys(batch))
        assert [len(level) for level in runs.levels] == [1, 1, 0, 1]  # eleven batches: 1 + 2 + 8
        stored = [run for level in runs.levels for run in level]
        assert "Exchange" not in plan(runs.merged(stored))
        assert plan(runs.uncounted(keys([1]))).count("Exchange") == 1  # only the new batch
        found = Counter(key for batch in batches for key in batch)
        got = [tuple(row) for row in runs.common_keys().collect()]
        assert sorted(got) == sorted((key, -key) for key, n in found.items() if n >= 12)
    finally:
        runs.close()
    assert not [t for t in spark.catalog.listTables() if t.name in runs.tables]


def test_benchmark_words_are_found(spark):
    rng = random.Random(2)
    words = ["a", "b", "É", "c3", "the"]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([0, 1, 3, 4, 5, 9])] + [(9, None), (3, "b-b B_b")]
    texts = [*ODD, *(f"{' '.join(rng.choices(words, k=20))}!" for _ in range(40)), "B b\x7fb (b)"]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower().decode())
    got = decontaminate.find_contamination(text_table(spark, texts), spark.createDataFrame(items, "item_id int, text string"), width=4)
    for row in got.collect():
        own, hit, ids = split(texts[row.doc_id]), set(), set()
        for item, text in items:
            parts = split(text)
            for window in {tuple(parts[i:i + 4]) for i in range(max(1, len(parts) - 3))} if parts else ():
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        ids.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(ids))
        assert sum(len(split(texts[row.doc_id][s.start:s.end])) for s in row.spans) == len(hit)


def test_passages_of_long_texts_and_empty_tables(spark):
    rng = random.Random(9)
    items = [(i, " ".join(str(rng.randrange(5000)) for _ in range(60))) for i in range(40)]
    words = [f"x{i % 999}" for i in range(200_000)]
    words[70_000:70_012] = items[7][1].split()[33:45]
    words[150_000:150_009] = items[8][1].split()[:9]  # one word short of a window
    docs, benchmark = text_table(spark, [" ".join(words), "x"]), spark.createDataFrame(items, "item_id int, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_contamination(docs, benchmark).collect()}
    assert got == {0: (200_000, 12, ["7"]), 1: (1, 0, [])}
    assert decontaminate.find_contamination(docs.limit(0), benchmark).count() == 0
    assert [r.n_hit for r in decontaminate.find_contamination(docs, benchmark.limit(0)).collect()] == [0, 0]


def test_packing_is_exact_and_tight(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    texts = [*ODD, *(" ".join(rng.choices(["word", "other,", "né", "12"], k=rng.choice([3, 9, 20, 300]))) for _ in range(120))]
    rows = packing.pack_documents(text_table(spark, texts), path, capacity=64).collect()
    tokenizer, total = Tokenizer.from_file(path), 0
    for doc, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        total += len(ids)
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 64 for r in pieces[1:])
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in pieces]
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64 and len(sequences) <= -(-total // 64) + 1


def test_shards_are_even_and_computable(spark):
    df = spark.range(1003).withColumn("shard", F.lit("clash")).repartition(7)
    rows = shard.shuffle_to_shards(df, [F.col("id")], shards=10, seed=4).collect()
    again = shard.shuffle_to_shards(df.repartition(3), [F.col("id")], shards=10, seed=4).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    for number in range(10):
        slots = sorted(r.slot for r in rows if r.shard == number)
        assert slots == list(range(len(slots))) and len(slots) in (100, 101)
    order = shard.Permutation(1003, 4)
    assert (order.backward(order.forward(np.arange(1003))) == np.arange(1003)).all()
    assert all(order.backward(np.array([r.slot * 10 + r.shard]))[0] == r.row_number for r in rows[:20])


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 40
    pages = [(5, "http://a/\r\nb", long), (2, None, long), (9, "u", long), (9, "u", long), (7, "u", "short"), (8, "u", "short"), (4, "u", None),
             (3, "u", "\r\n\r\nWARC/1.1" * 50_000)]
    rows = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)).collect()
    wanted = []
    for page, _, html in pages:
        data = (html or "").encode()
        repeat = html == long and page != 2
        wanted.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if repeat else "response", 2 if repeat else None))
    assert sorted(map(tuple, rows)) == sorted(wanted)


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 64))
    vectors = [*(c + rng.standard_normal(64) * 0.22 for c in centres for _ in range(8)), centres[0], centres[0], *rng.standard_normal((100, 64))]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 64, [float("nan")] * 64, [None] * 64, []]
    rows += [(900 + i, v, 1) for i, v in enumerate(odd)] + [(950, rows[0][1], None)]
    got = {r.vec_id: r for r in lattice.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = np.array([v / np.linalg.norm(v) for v in vectors])
    labels = np.arange(len(units)) % 2
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(units), dtype=bool)
    counts = np.array([got[i].n_links for i in range(len(units))])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.9 * linked.sum() > 100
    assert all(tuple(got[i])[1:] == (0, i, True) for i in [*range(900, 905), 950])
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_languages_and_undetermined_texts(spark):
    rng = random.Random(6)
    letters = {"aa": "abcde", "bb": "uvwxé"}
    make = lambda lang: " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 6))) for _ in range(12))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)] + [(99, None, "aa"), (98, "abc", None)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [*(make(lang) for lang in ["aa", "bb"] * 10), None, "", "12 !?", "²", "½ ③"]
    got = language.identify(text_table(spark, asked), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["aa", "bb"] * 10 + ["und"] * 5
    assert all(0 <= r.score <= 1 for r in got)
    unseen = language.identify(text_table(spark, ["Привет, мир", "κόσμε " * 9]), model).collect()
    assert [r.score for r in unseen] == [0.5, 0.5]


def test_language_entries_are_the_n_grams_of_each_word():
    words = ["a", "été", "banana", "ßx", "banana"]
    for length in range(language.LONGEST + 1):
        own = [[word] if not length else [p[i:i + length] for p in [f" {word} " if length > 1 else word] for i in range(len(p) - length + 1)]
               for word in words]
        hashes, owner = language.entries(words, length)
        assert owner.tolist() == [i for i, found in enumerate(own) for _ in found]
        names = [gram for found in own for gram in found]
        assert len({*zip(names, hashes.tolist())}) == len(set(names)) == len(set(hashes.tolist()))


def test_languages_of_long_texts_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "der Hund und die Katze", "de"), (2, "the dog and the cat", "en")], "doc_id long, text string, lang string")
    model = language.learn(rows)
    asked = text_table(spark, ["the dog " * 600_000, "und"])
    assert [r.lang_pred for r in language.identify(asked, model).orderBy("doc_id").collect()] == ["en", "de"]
    assert language.identify(asked.limit(0), model).count() == 0
    assert {r.lang_pred for r in language.identify(asked, language.learn(rows.limit(0))).collect()} == {"und"}


def test_toxic_words_in_new_texts(spark):
    rng = random.Random(7)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    make = lambda toxic: " ".join([*rng.choices(plain, k=20), *(["Nasty!"] if toxic else [])])
    rows = [(i, make(i % 3 == 0), int(i % 3 == 0)) for i in range(300)] + [(999, None, 1)]
    model = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    got = toxicity.score(text_table(spark, [*(make(i % 2) for i in range(40)), None, ""]), model).orderBy("doc_id").collect()
    assert [r.score >= 0.7 for r in got] == [bool(i % 2) for i in range(40)] + [False] * 2
    none = toxicity.learn(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert toxicity.score(text_table(spark, ["a"]), none).first().score == pytest.approx(0.5)
