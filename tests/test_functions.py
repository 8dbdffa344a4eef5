"""Scalar functions on hand-picked edge values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import functions as sf


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_weekday_conventions_and_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2018, 11, 4),), (dt.date(2018, 12, 31),)], "d date")
    rows = df.select(
        sf.calendar_parts(F.col("d"), "monday0")["weekday"].alias("m0"),
        sf.calendar_parts(F.col("d"), "sunday1")["weekday"].alias("s1"),
        sf.calendar_parts(F.col("d"), "sunday0")["weekday"].alias("s0"),
        F.weekofyear("d").alias("week"), F.year("d").alias("year")).collect()
    assert (rows[0]["m0"], rows[0]["s1"], rows[0]["s0"]) == (6, 1, 0)
    assert (rows[1]["week"], rows[1]["year"]) == (1, 2018)


def test_epoch_conversions_keep_or_cut_milliseconds(spark):
    ms = 1541289601789
    df = spark.createDataFrame([(ms,)], "ts bigint")
    row = df.select(sf.from_epoch_ms(F.col("ts")).alias("a"), sf.from_epoch_ms_seconds(F.col("ts")).alias("b")).first()
    assert row["a"] == dt.datetime(2018, 11, 4, 0, 0, 1, 789000)
    assert row["b"] == dt.datetime(2018, 11, 4, 0, 0, 1)


def test_sas_days(spark):
    assert one(spark, sf.from_sas_days(F.col("x")), 20545.0, "x double") == dt.date(2016, 4, 1)
    assert one(spark, sf.from_sas_days(F.col("x")), None, "x double") is None


def test_parse_date_lenient_and_strict(spark):
    assert one(spark, sf.parse_date(F.col("x"), "MMddyyyy"), "10292016", "x string") == dt.date(2016, 10, 29)
    assert one(spark, sf.parse_date(F.col("x"), "MMddyyyy"), "xx", "x string") is None
    with pytest.raises(Exception):
        one(spark, sf.parse_date(F.col("x"), "MMddyyyy", strict=True), "xx", "x string")


def test_recode_and_split_once(spark):
    mapping = {"Georgia (State)": "Georgia"}
    assert one(spark, sf.recode(F.col("x"), mapping), "Georgia (State)", "x string") == "Georgia"
    assert one(spark, sf.recode(F.col("x"), mapping), "Ohio", "x string") == "Ohio"
    df = spark.createDataFrame([("US-U-A",), ("US",)], "x string")
    rows = df.select(sf.split_once(F.col("x"), "-", 0).alias("a"), sf.split_once(F.col("x"), "-", 1).alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [("US", "U-A"), ("US", None)]


def test_ids_and_numbers(spark):
    assert one(spark, sf.id_to_text(F.col("x")), 10000001.0, "x double") == "10000001"
    assert one(spark, sf.to_int(F.col("x")), "2016.0", "x string") == 2016
    assert one(spark, sf.to_int(F.col("x")), "abc", "x string") is None
    assert one(spark, sf.round_half_even(F.col("x"), 1), 0.25, "x double") == 0.2
    assert one(spark, sf.round_half_away(F.col("x"), 1), 0.25, "x double") == 0.3
    assert one(spark, sf.to_whole_decimal(F.col("x")), 152.92036, "x double") == Decimal(153)
    assert one(spark, sf.to_whole_decimal(F.col("x"), "truncate"), 152.92036, "x double") == Decimal(152)


def test_round_half_even_matches_numpy_rule(spark):
    import numpy as np
    values = [round(x * 0.00005, 8) for x in range(-4000, 4000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(sf.round_half_even(F.col("x"), 4)).collect()]
    assert got == [float(np.round(v, 4)) for v in values]


def test_hash_key(spark):
    df = spark.createDataFrame([(7, dt.datetime(2018, 11, 4, 0, 0, 1)), (None, dt.datetime(2018, 11, 4))],
                               "s bigint, t timestamp")
    got = [r[0] for r in df.select(sf.hash_key(F.col("s"), F.col("t"))).collect()]
    assert got == ["ad424ac8c2357e7a067e77536a280dea", None]


def test_user_id_and_nonempty(spark):
    df = spark.createDataFrame([("39",), ("",), (None,)], "u string")
    rows = df.select(sf.user_id(F.col("u")).alias("id"), sf.is_nonempty(F.col("u")).alias("ne")).collect()
    assert [r.id for r in rows] == [39, None, None]
    assert [r.ne for r in rows] == [True, False, False]
