"""Declared schemas of the raw inputs and a loader for their Parquet copies.

Raw inputs keep the names and types their producers use. Song records and the
activity log arrive as JSON records (one song per file, one log file per day);
the arrival records as a SAS export; airports, cities and temperatures as
all-text CSV. Here each is also available as one Parquet table per source,
``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SONG_FILES = _struct(
    ("song_id", S), ("num_songs", I), ("artist_id", S), ("artist_latitude", D),
    ("artist_longitude", D), ("artist_location", S), ("artist_name", S), ("title", S),
    ("duration", D), ("year", I), ("file_name", S),
)

LISTEN_LOG = _struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("sessionId", L), ("song", S), ("status", I),
    ("ts", L), ("userAgent", S), ("userId", S), ("log_file", S),
)

ARRIVALS = _struct(
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D),
    ("i94port", S), ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D),
    ("i94bir", D), ("i94visa", D), ("count", D), ("dtadfile", S), ("visapost", S),
    ("occup", S), ("entdepa", S), ("entdepd", S), ("entdepu", S), ("matflag", S),
    ("biryear", D), ("dtaddto", S), ("gender", S), ("insnum", S), ("airline", S),
    ("admnum", D), ("fltno", S), ("visatype", S),
)

AIRPORT_CODES = _struct(*[(c, S) for c in (
    "ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region",
    "municipality", "gps_code", "iata_code", "local_code", "coordinates",
)])

CITY_DEMOGRAPHICS = _struct(*[(c, S) for c in (
    "city", "state", "median_age", "male_population", "female_population",
    "total_population", "number_of_veterans", "foreign_born", "average_household_size",
    "state_code", "race", "count",
)])

STATE_TEMPERATURE = _struct(*[(c, S) for c in (
    "dt", "AverageTemperature", "AverageTemperatureUncertainty", "State", "Country",
)])

SCHEMAS: dict[str, T.StructType] = {
    "song_files": SONG_FILES,
    "listen_log": LISTEN_LOG,
    "arrivals": ARRIVALS,
    "airport_codes": AIRPORT_CODES,
    "city_demographics": CITY_DEMOGRAPHICS,
    "state_temperature": STATE_TEMPERATURE,
}

RAW_TABLES = tuple(SCHEMAS)
MUSIC_TABLES = ("song_files", "listen_log")
STATES_TABLES = ("arrivals", "airport_codes", "city_demographics", "state_temperature")
TEXT_TABLES = ("airport_codes", "city_demographics", "state_temperature")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared column types."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
