"""Quality checks pass on good tables and fail, as they should, on bad ones."""

import pytest
from pyspark.sql import types as T

from starmart.quality import checks, profile
from starmart.spec import TableSpec


def test_nonempty_report_and_gate(spark):
    full = spark.createDataFrame([(1,)], "a int")
    empty = spark.createDataFrame([], "a int")
    report = checks.check_nonempty({"full": full, "empty": empty, "also_empty": empty})
    assert {r.table_name: (r.row_count, r.passed) for r in report.collect()} == {
        "full": (1, True), "empty": (0, False), "also_empty": (0, False)}
    with pytest.raises(checks.QualityError, match="table empty is empty"):
        checks.assert_nonempty(report, ["full", "empty", "also_empty"])
    checks.assert_nonempty(checks.check_nonempty({"full": full}), ["full"])


def test_primary_key_check(spark):
    good = spark.createDataFrame([(1,), (2,)], "k int")
    bad = spark.createDataFrame([(1,), (1,), (None,), (2,)], "k int")
    assert tuple(checks.check_primary_key(good, ["k"], "t").first())[1:] == (2, 0, 0, True)
    assert tuple(checks.check_primary_key(bad, ["k"], "t").first())[1:] == (3, 1, 1, False)


def test_contract_check(spark):
    spec = TableSpec("t", T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())]),
                     not_null=("a",), max_length={"a": 3})
    good = spark.createDataFrame([("abc", 1)], "a string, b int")
    bad = spark.createDataFrame([("abcd", 1), (None, 2)], "a string, b bigint")
    assert all(r.passed for r in checks.check_contract(good, spec).collect())
    rows = {r.column_name: r for r in checks.check_contract(bad, spec).collect()}
    assert (rows["a"].null_violations, rows["a"].length_violations, rows["a"].passed) == (1, 1, False)
    assert (rows["b"].type_ok, rows["b"].actual_type) == (False, "bigint")


def test_idempotence_check_counts_multiplicity(spark):
    before = spark.createDataFrame([(1,), (1,), (2,)], "a int")
    same = spark.createDataFrame([(2,), (1,), (1,)], "a int")
    changed = spark.createDataFrame([(1,), (2,), (3,)], "a int")
    assert tuple(checks.check_idempotent(before, same, "t").first())[1:] == (0, 0, True)
    assert tuple(checks.check_idempotent(before, changed, "t").first())[1:] == (1, 1, False)


def test_references_show_orphans(spark):
    fact = spark.createDataFrame([("CA",), ("CA",), ("OR",)], "s string")
    temps = spark.createDataFrame([("CA",)], "code string")
    rows = {r.s: r.t for r in checks.check_references(fact, "s", {"t": (temps, "code")}).collect()}
    assert rows == {"CA": "CA", "OR": None}


def test_duplicates_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    assert tuple(checks.check_duplicates(df, "t").first()) == ("t", 3, 2, 1)


def test_profiles(spark):
    t = spark.createDataFrame([("x", 0.0), ("x", -0.0), (None, None), ("y", 1.0)], "s string, d double")
    empty_col = spark.createDataFrame([(None,)], "e string")
    tables = {"t": t, "e": empty_col}
    card = {(r.table_name, r.column_name): r.distinct_values for r in profile.profile_cardinality(tables).collect()}
    assert card == {("t", "s"): 2, ("t", "d"): 2, ("e", "e"): 0}
    approx = {(r.table_name, r.column_name): r.approx_distinct
              for r in profile.profile_cardinality_approx(tables).collect()}
    assert approx == card
    nulls = {(r.column_name): (r.data_type, r.non_null, r.has_missing) for r in profile.profile_nulls({"t": t}).collect()}
    assert nulls == {"s": ("string", 3, True), "d": ("double", 3, True)}
    desc = {r.column_name: (r["count"], r.unique, r.top, r.freq)
            for r in profile.profile_describe({"t": t.select("s"), "e": empty_col}).collect()}
    assert desc == {"s": (3, 2, "x", 2), "e": (0, 0, None, None)}


def test_duplicates_exact_for_copies_and_near_copies(spark):
    rows = [(1, "a", 1.0)] * 50 + [(1, "a", 2.0), (None, None, None), (None, None, None), (2, "b", -0.0), (2, "b", 0.0)]
    df = spark.createDataFrame(rows, "a int, b string, c double")
    expected_distinct = df.distinct().count()
    assert tuple(checks.check_duplicates(df, "t").first()) == ("t", 55, expected_distinct, 55 - expected_distinct)
    empty = spark.createDataFrame([], "a int")
    assert tuple(checks.check_duplicates(empty, "e").first()) == ("e", 0, 0, 0)


def test_duplicates_are_grouped_by_digests_and_not_by_whole_rows(spark):
    df = spark.createDataFrame([("a", None, 1.0), (None, "a", 1.0), ("a", None, 1.0), ("ab", "c", 1.0), ("a", "bc", 1.0)], "wide string, b string, c double")
    report = checks.check_duplicates(df, "t")
    assert tuple(report.first()) == ("t", 5, 4, 1)
    shuffles = [line for line in report._jdf.queryExecution().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("wide" in line for line in shuffles)
