"""Secrets against a plain search with regular expressions. All credentials are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from starmart.llm.secrets import RULES, Rule, SecretLedger

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def expected(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def made_up(rng):
    parts = ["password", "API_KEY", "Token", "secret", '"', "'", " ", " : ", "=", "abcdefgh", "short", "AKIA", "ABCDEFGH2345", "0123456789abcdef", "f" * 31,
             "é", "😀", "\n", "x" * 9]
    return "".join(rng.choices(parts, k=rng.randint(1, 25)))


def test_findings_equal_a_plain_search_in_every_place(spark, scratch):
    rng = random.Random(4)
    odd = [None, "", " ", "token=secret:abcdefgh", "password=", "token: 12345678", "AKIA" * 5, "AKIAAKIA" + "A" * 7 + " AKIA", "a" * 32, "é" * 9 + "f" * 40,
           "\n".join(f"user{i} password={i:08d}" for i in range(4000))]
    texts = [*odd, *(made_up(rng) for _ in range(1500))]
    texts += ["my token=abcdefgh"] * 300
    docs = spark.createDataFrame([(i, t, "kept", "replaced") for i, t in enumerate(texts)], "path long, text string, found string, secrets string").repartition(6)
    ledger = SecretLedger(spark, f"{scratch}/ledger")
    ledger.scan(docs)
    got = ledger.findings(docs).collect()
    assert len(got) == len(texts) and {r.found for r in got} == {"kept"}
    assert {r.path: [tuple(s) for s in r.secrets] for r in got} == {i: expected(t) for i, t in enumerate(texts)}


def test_only_new_texts_and_new_rules_are_scanned(spark, scratch):
    frame = lambda rows: spark.createDataFrame(rows, "path string, text string")
    old = frame([("a@1", "token=abcdefgh"), ("b@1", "token=abcdefgh"), ("c@1", "none")])
    new = frame([("a@2", "token=abcdefgh"), ("c@2", "ticket T-12")])
    ledger = SecretLedger(spark, f"{scratch}/ledger")
    ledger.scan(old)
    assert ledger.read().count() == 2
    ledger.scan(old)
    ledger.scan(new)
    assert ledger.read().count() == 3
    # A later run knows the stored ledger, and applies only the rules that it adds or changes.
    later = SecretLedger(spark, f"{scratch}/ledger", (*RULES[1:], Rule("assign", "token=[a-d]+", version=2), Rule("ticket", r"T-\d+")))
    later.scan(old.union(new))
    rows = later.read().where(F.array_contains("rules", "ticket/1"))
    assert [r.rules for r in rows.collect()] == [["assign/2", "ticket/1"]] * 3
    got = {r.path: [tuple(s) for s in r.secrets] for r in later.findings(old.union(new)).collect()}
    assert got == {"a@1": [("assign", 0, 10)], "b@1": [("assign", 0, 10)], "a@2": [("assign", 0, 10)], "c@1": [], "c@2": [("ticket", 7, 11)]}


def test_no_rows(spark, scratch):
    docs = spark.createDataFrame([], "path long, text string")
    ledger = SecretLedger(spark, f"{scratch}/ledger")
    ledger.scan(docs)
    assert ledger.findings(docs).count() == 0
