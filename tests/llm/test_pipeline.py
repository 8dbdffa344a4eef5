"""Which documents the stages of the corpus pipeline keep. All texts are made up for the tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], SCHEMA)


def test_one_of_many_copies_survives_the_removal_of_lines(spark):
    copied, footer = "First line\n\n  Second line", "All rights reserved"
    rows = [(i, copied) for i in range(30, 18, -1)] + [(None, copied)]
    rows += [(i, f"{footer}\nOwn line {i}") for i in range(40, 52)] + [(60, footer), (61, footer), (None, "Second line"), (70, " \n"), (71, None)]
    found = corpus_pipeline.drop_repeated_lines(spark, table(spark, rows), "").collect()
    wanted = [(19, copied), *((i, f"Own line {i}") for i in range(40, 52)), (60, footer), (None, "Second line")]
    assert sorted(map(tuple, found), key=str) == sorted(((i, t, len(t)) for i, t in wanted), key=str)


def test_near_duplicates_with_missing_and_shared_ids(spark):
    first, second, third = (" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "green", "blue"))
    largest = 2**63 - 1
    rows = [(1, first), (5, f"{first} more"), (5, second), (7, third), (7, third), (None, first), (None, "alone"), (8, None), (largest, f"{second} more"),
            (largest, "last"), (-largest, "least")]
    found = corpus_pipeline.keep_one_of_each(spark, table(spark, rows), "").select("doc_id", "text").collect()
    wanted = [(1, first), (5, second), (7, third), (None, first), (None, "alone"), (8, None), (largest, "last"), (-largest, "least")]
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_all_stages_with_clashing_columns(spark, scratch):
    words = "red green blue grey black white pink brown gold silver".split()
    prose = lambda i: " ".join(random.Random(i).choices(words, k=40))
    passage = " ".join(f"question{i}" for i in range(12))
    rows = [(i, prose(i), "en") for i in range(12)] + [(20, prose(3), "en"), (21, f"{prose(5)} {passage}", "en"), (22, None, None), (23, "12 ½", None)]
    rows += [(i, f"shared footer\n{prose(i)}", "en") for i in range(30, 42)]
    clashing = ["n_chars", "score", "n_lines", "n_dropped", "n_words", "n_hit", "items", "spans", "lang_pred", "common", "piece"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", *[f"CAST(doc_id AS int) AS {c}" for c in clashing])
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        assert all(r.score == r.doc_id and r.n_lines == r.doc_id and r.n_hit == r.doc_id for r in kept.collect()), name
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {*range(12), *range(30, 42)}
