"""Cleaning of the four raw state sources into typed staging rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import from_sas_days
from starmart.functions.numeric import round_half_even, to_int, to_number
from starmart.functions.text import id_to_text, split_once
from starmart.operators.aggregate import pivot_mean
from starmart.operators.joins import conform_keys

# Race values of the demographics source and the column each becomes.
RACES = {
    "American Indian and Alaska Native": "american_indian_and_alaska_native",
    "Asian": "asian",
    "Black or African-American": "black_or_african_american",
    "Hispanic or Latino": "hispanic_or_latino",
    "White": "white",
}
POPULATION_COLUMNS = ("male_population", "female_population", "total_population", "number_of_veterans",
                      "foreign_born")
CITY_COLUMNS = ("city", "state", "median_age", *POPULATION_COLUMNS, "average_household_size", "state_code")

OPEN_ENDED = "D/S"
ARRIVAL_DROPPED = ("visapost", "occup", "entdepu", "insnum")
ARRIVAL_INT_COLUMNS = ("i94yr", "i94mon", "i94mode", "i94bir", "i94visa", "count", "biryear")
ARRIVAL_ID_COLUMNS = ("cicid", "i94cit", "i94res", "admnum")
ARRIVAL_COLUMNS = ("cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr",
                   "depdate", "i94bir", "i94visa", "count", "dtadfile", "entdepa", "entdepd", "matflag",
                   "biryear", "dtaddto", "gender", "airline", "admnum", "fltno", "visatype")
FILE_DATE_FORMAT = "yyyyMMdd"
ADMIT_DATE_FORMAT = "MMddyyyy"

US = "US"
UNITED_STATES = "United States"
TEMPERATURE_SINCE = "2003-01-01"


def clean_airports(raw: DataFrame) -> DataFrame:
    """Open US airports: region after the first '-', longitude and latitude from the
    coordinates (4 places, half to even), numeric elevation. Unused columns are
    dropped before incomplete rows, so a missing elevation drops the airport and
    a missing IATA code does not."""
    kept = raw.where((F.col("iso_country") == F.lit(US)) & (F.col("type") != F.lit("closed"))
                     & F.col("type").contains("airport"))
    coords = F.col("coordinates")
    return kept.select(
        "ident", "type", "name",
        to_number(F.col("elevation_ft")).alias("elevation_ft"),
        split_once(F.col("iso_region"), "-", 1).alias("region"),
        round_half_even(to_number(F.trim(split_once(coords, ",", 0))), 4).alias("longitude"),
        round_half_even(to_number(F.trim(split_once(coords, ",", 1))), 4).alias("latitude"),
    ).dropna("any")


def clean_cities(raw: DataFrame, pivot_key: Sequence[str] = ("city",)) -> DataFrame:
    """Complete demographic rows with the five race counts as columns.

    Incomplete rows drop first. Race values are the mean count over rows with the
    same ``pivot_key`` and race: by city name alone, same-named cities in two
    states share it; pass ``("city", "state")`` to keep them apart. Typed city
    columns; equal rows collapse to one per city and state.
    """
    complete = raw.dropna("any")
    wide = pivot_mean(complete, list(pivot_key), "race", "count", RACES)
    base = complete.drop("race", "count")
    joined = base.join(wide, list(pivot_key), "left")
    return joined.select(
        "city", "state",
        to_number(F.col("median_age")).alias("median_age"),
        *[to_int(F.col(c)).alias(c) for c in POPULATION_COLUMNS],
        to_number(F.col("average_household_size")).alias("average_household_size"),
        "state_code",
        *[F.col(c) for c in RACES.values()],
    ).distinct()


def city_state_codes(raw: DataFrame) -> DataFrame:
    """The state codes (column ``state_code``) that ``clean_cities`` keeps, without
    pivoting: its rows are exactly the complete raw rows, so their codes agree."""
    return raw.dropna("any").select("state_code").distinct()


def city_state_pairs(raw: DataFrame) -> DataFrame:
    """The distinct (state, state_code) pairs of ``clean_cities``, without pivoting."""
    return raw.dropna("any").select("state", "state_code").distinct()


def _converted_arrivals(raw: DataFrame) -> list[Column]:
    cols = []
    for c in ARRIVAL_COLUMNS:
        src = F.col(c)
        if c in ARRIVAL_ID_COLUMNS:
            cols.append(id_to_text(src).alias(c))
        elif c in ARRIVAL_INT_COLUMNS:
            cols.append(to_int(src).alias(c))
        elif c in ("arrdate", "depdate"):
            cols.append(from_sas_days(src).alias(c))
        elif c == "dtadfile":
            cols.append(F.try_to_date(src, FILE_DATE_FORMAT).alias(c))
        elif c == "dtaddto":
            cols.append(F.try_to_date(src, ADMIT_DATE_FORMAT).alias(c))
        else:
            cols.append(src)
    return cols


def clean_arrivals_cloud(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Arrivals with an end date (not 'D/S', not NULL) in a known state, converted:
    SAS day numbers to dates, date text to dates (bad text gives NULL), whole
    numbers to int and float ids to digit text. The state filter is a semi-join
    against the cities' state codes (any frame with a ``state_code`` column),
    not a list collected to the driver."""
    kept = raw.where(F.col("dtaddto") != F.lit(OPEN_ENDED))
    known = conform_keys(kept, "i94addr", (cities, "state_code"))
    return known.select(*_converted_arrivals(known))


def clean_arrivals_local(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, set-aside rows) the single-site way.

    Only 'D/S' stays drop (undated stays are kept) and every state is kept. Parsing
    is strict: a row with date text that does not parse, or a missing whole-number
    field, is set aside with the name of the first failing column in ``reason``.
    """
    kept = raw.where(~F.col("dtaddto").eqNullSafe(F.lit(OPEN_ENDED)))
    converted = kept.select(*_converted_arrivals(kept), F.col("dtadfile").alias("_dtadfile"),
                            F.col("dtaddto").alias("_dtaddto"))
    reason = None
    checks = [("dtadfile", F.col("_dtadfile").isNotNull() & F.col("dtadfile").isNull()),
              ("dtaddto", F.col("_dtaddto").isNotNull() & F.col("dtaddto").isNull()),
              *[(c, F.col(c).isNull()) for c in ARRIVAL_INT_COLUMNS]]
    for name, failed in checks:
        reason = (F.when if reason is None else reason.when)(failed, F.lit(name))
    marked = converted.withColumn("reason", reason)
    good = marked.where(F.col("reason").isNull()).select(*ARRIVAL_COLUMNS)
    bad = marked.where(F.col("reason").isNotNull()).select(
        *ARRIVAL_COLUMNS, F.col("_dtadfile").alias("dtadfile_text"), F.col("_dtaddto").alias("dtaddto_text"),
        "reason")
    return good, bad


def clean_temperature(raw: DataFrame) -> DataFrame:
    """US state readings from 2003 on, complete rows only, dates parsed and both
    measures rounded to one place, half to even."""
    kept = raw.where((F.col("Country") == F.lit(UNITED_STATES)) & (F.col("dt") >= F.lit(TEMPERATURE_SINCE)))
    complete = kept.drop("Country").dropna("any")
    return complete.select(
        F.try_to_date(F.col("dt"), "yyyy-MM-dd").alias("dt"),
        round_half_even(to_number(F.col("AverageTemperature")), 1).alias("AverageTemperature"),
        round_half_even(to_number(F.col("AverageTemperatureUncertainty")), 1).alias("AverageTemperatureUncertainty"),
        "State",
    )
