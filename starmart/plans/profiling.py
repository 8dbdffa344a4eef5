"""Profiles and duplicate counts of the raw input tables.

Every function takes ``(spark, root)`` where ``root`` holds the raw tables as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.ordering import union_all
from starmart.quality import checks, keys, profile, quantiles
from starmart.session import use_job_settings, work_dir
from starmart.sources import raw
from starmart.sources.files import read_json_glob


def _tables(spark: SparkSession, root: str, names=raw.RAW_TABLES) -> dict[str, DataFrame]:
    use_job_settings(spark)
    return {n: raw.load(spark, root, n) for n in names}


def check_duplicates(spark, root):
    return union_all(*[checks.check_duplicates(df, n) for n, df in _tables(spark, root).items()])


def profile_nulls(spark, root):
    return profile.profile_nulls(_tables(spark, root))


def profile_cardinality(spark, root):
    return profile.profile_cardinality(_tables(spark, root))


def profile_cardinality_approx(spark, root):
    return profile.profile_cardinality_approx(_tables(spark, root))


def profile_describe(spark, root):
    return profile.profile_describe(_tables(spark, root, raw.TEXT_TABLES))


def candidate_keys(spark, root):
    return union_all(*[keys.candidate_keys(df, n) for n, df in _tables(spark, root).items()])


def joinable_columns(spark, root):
    return keys.joinable_columns(_tables(spark, root))


def profile_quantiles(spark, root):
    """Quantiles after two loads: half of the files of each table, then the others."""
    files = {"song_files": "file_name", "listen_log": "log_file", "arrivals": "dtadfile"}
    tables, summary = _tables(spark, root, files), quantiles.ColumnQuantiles(spark, work_dir(spark, "quantiles"))
    for load in range(2):
        summary.add({n: df.where(F.pmod(F.xxhash64(files[n]), F.lit(2)) == load) for n, df in tables.items()}, load)
    return summary.read()


def lake_field_types(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the song and log records below ``root``, with the types found by reading them."""
    use_job_settings(spark)
    return profile.filled_fields({"song_data": read_json_glob(spark, f"{root}/song_data/*/*/*/*.json"),
                                  "log_data": read_json_glob(spark, f"{root}/log_data/*/*/*.json")})
