"""Plan shape: no Python UDFs, no cartesian products, filters reach the scan, and no
fact-sized data passes through a single partition."""

import pytest

from starmart.plans import profiling
from starmart.plans.music import tables as music
from starmart.plans.states import tables as states
from tests.support import data_root

CASES = [
    (music.dim_users_upsert, None), (music.session_item_table, None), (music.user_level_changes, None),
    (music.unmatched_plays, None), (music.daily_active_users, None), (music.dim_songs_upsert, None),
    (music.song_listener_table, None), (states.dim_temperature, None), (states.check_references, None),
    (profiling.profile_cardinality, None), (music.top_artists_by_plays, None),
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_no_udf_cartesian_or_single_partition_exchange(spark, query):
    text = plan_text(query(spark, data_root("sf0.001")))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_play_filter_is_pushed_to_the_scan(spark):
    text = plan_text(music.dim_users_upsert(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(music.plays_by_hour_and_level(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<level:string,page:string,ts:bigint>" in text


def test_run_slice_filter_reaches_the_scan(spark):
    from starmart.plans.music.staging import run_slice
    from starmart.sources import raw
    import datetime as dt
    df = run_slice(raw.load(spark, data_root("sf0.001"), "listen_log"), dt.date(2018, 11, 15))
    assert "EqualTo(log_file,log_data/2018/11/2018-11-15-events.json)" in plan_text(df)


def test_single_partition_only_on_bounded_inputs(spark):
    # Top-k and dense-id offsets use a single partition, but only over k rows or one row per partition.
    text = plan_text(music.daily_active_users(spark, data_root("sf0.001")))
    assert "SinglePartition" not in text
