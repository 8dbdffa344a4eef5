"""Text survives CSV files; gates and contract checks report what they promise. Rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from starmart.operators.joins import conform_keys
from starmart.plans.music import jobs, specs, tables
from starmart.quality.checks import QualityError, check_duplicates, count_violations
from starmart.session import checkpoint_root
from starmart.sinks.files import write_csv, write_query_table
from starmart.sources.files import read_csv_text, read_written_csv
from tests.support import data_root

ROWS = [(1, "two\nlines"), (2, ""), (3, None), (4, 'a "quoted", part '), (5, " é\r\n")]


@pytest.mark.parametrize("header", [True, False])
def test_written_csv_reads_back_unchanged(spark, scratch, header):
    df = spark.createDataFrame(ROWS, "id int, text string")
    write_csv(df, f"{scratch}/out", header=header)
    assert sorted(map(tuple, read_written_csv(spark, f"{scratch}/out", df.schema, header).collect())) == ROWS


def test_source_csv_keeps_line_breaks_in_fields(spark, scratch):
    with open(f"{scratch}/in.csv", "w", encoding="utf-8") as out:
        out.write('id,name\n1,"two\nlines"\n2,\n')
    assert [tuple(r) for r in read_csv_text(spark, f"{scratch}/in.csv").collect()] == [("1", "two\nlines"), ("2", None)]


def test_query_table_has_one_file_per_bucket(spark, scratch):
    df = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("c")).repartition(16)
    write_query_table(df, "one_file_per_bucket", f"{scratch}/t", ["k"], ["c"], 4)
    assert len(spark.table("one_file_per_bucket").inputFiles()) == 4
    spark.sql("drop table one_file_per_bucket")


def test_keys_are_reduced_before_the_semi_join(spark):
    df, other = spark.createDataFrame([("CA",), ("XX",)], "k string"), spark.createDataFrame([("CA",)] * 5, "c string")
    joined = conform_keys(df, "k", (other, "c"))
    assert [r.k for r in joined.collect()] == ["CA"]
    assert "Aggregate" in joined._jdf.queryExecution().optimizedPlan().toString()


def test_duplicates(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (None, None)], "a int, b string")
    assert [tuple(r) for r in check_duplicates(df, "t").collect()] == [("t", 4, 3, 1)]
    assert [tuple(r) for r in check_duplicates(df.limit(0), "t").collect()] == [("t", 0, 0, 0)]


def test_violations_of_declared_columns(spark):
    users = spark.createDataFrame([(1, "x" * 257, "a", "F", None), (None, "é" * 128, "a", "F", "free"), (None, "é" * 129, "a", "F", "free")],
                                  specs.WAREHOUSE["users"].schema)
    found = {(r.column_name, r.rule): r.violations for r in count_violations(users, specs.WAREHOUSE["users"]).collect()}
    assert found == {("userid", "null"): 2, ("first_name", "length"): 2, ("last_name", "length"): 0, ("gender", "length"): 0, ("level", "length"): 0}
    with pytest.raises(QualityError):
        count_violations(users.withColumn("userid", F.lit("1")), specs.WAREHOUSE["users"])


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)
        getConf = staticmethod(dict)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session)


def test_lookups_leave_the_session_as_it_was_and_tables_can_be_dropped(spark, scratch):
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    before = spark.conf.get(setting)
    assert tables.song_at_session_item(spark, data_root("sf0.001")).count() == 1
    assert spark.conf.get(setting) == before
    known = {t.name for t in spark.catalog.listTables()}
    jobs.run_keyed_tables(spark, data_root("sf0.001"), f"{scratch}/keyed")
    assert len({t.name for t in spark.catalog.listTables()} - known) == 3
    jobs.drop_keyed_tables(spark, f"{scratch}/keyed")
    assert {t.name for t in spark.catalog.listTables()} == known
    assert spark.read.parquet(f"{scratch}/keyed/session_item").count() > 0
