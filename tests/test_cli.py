"""The command line runs a job end to end."""

from starmart.__main__ import main
from tests.support import data_root


def test_cli_runs_warehouse_job(spark, scratch):
    assert main(["music-warehouse", data_root("sf0.001"), f"{scratch}/wh"]) == 0
    assert spark.read.parquet(f"{scratch}/wh/songplays").count() > 0
    assert spark.read.parquet(f"{scratch}/wh/checks/nonempty").where("passed").count() == 7
