"""State dimensions and the arrivals fact, all keyed by state code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import season_of
from starmart.functions.numeric import exact_mean, exact_sum
from starmart.functions.text import recode
from starmart.operators.aggregate import pivot_complete
from starmart.operators.joins import conform_keys, translate_key
from starmart.plans.states.cleaning import POPULATION_COLUMNS, RACES, TEMPERATURE_SINCE, UNITED_STATES

# State names of the temperature source that differ from the demographics source.
STATE_NAME_FIXES = {"Georgia (State)": "Georgia", "District Of Columbia": "District of Columbia"}
SEASON_COLUMNS = {"Fall": "FallAvgTemp", "Summer": "SummerAvgTemp", "Spring": "SpringAvgTemp",
                  "Winter": "WinterAvgTemp"}


def _one_place(c):
    return F.round(c, 1).cast("double")


def dim_airports(airports: DataFrame, cities: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Airports per region, for regions that also have cities and arrivals.
    Aggregated first, so the semi-joins see one row per region. ``cities`` needs
    only a ``state_code`` column and ``arrivals`` an ``i94addr`` column."""
    counts = airports.groupBy("region").agg(F.count("ident").alias("totalAirport"))
    return conform_keys(counts, "region", (cities, "state_code"), (arrivals, "i94addr"))


def dim_cities(cities: DataFrame, airports: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per state code: population sums, race sums and mean age and household size,
    rounded to one place half away from zero on exact decimal values."""
    agg = cities.groupBy("state_code").agg(
        _one_place(exact_mean(F.col("median_age"))).alias("median_age"),
        *[F.sum(c).cast("long").alias(c) for c in POPULATION_COLUMNS],
        _one_place(exact_mean(F.col("average_household_size"))).alias("average_household_size"),
        *[_one_place(exact_sum(F.col(c))).alias(c) for c in RACES.values()],
    )
    return conform_keys(agg, "state_code", (airports, "region"), (arrivals, "i94addr"))


def seasonal_readings(temperature: DataFrame, measure: str = "AverageTemperature") -> DataFrame:
    """Readings with recoded state name and season."""
    return temperature.select(recode(F.col("State"), STATE_NAME_FIXES).alias("State"),
                              season_of(F.col("dt")).alias("season"), F.col(measure).alias("reading"))


def dim_temperature(temperature: DataFrame, cities: DataFrame, airports: DataFrame,
                    arrivals: DataFrame) -> DataFrame:
    """Mean reading per season for each state code; states lacking a season drop,
    as do states without a code, airports or arrivals. ``cities`` needs only the
    ``state`` and ``state_code`` columns (the name-to-code bridge)."""
    readings = seasonal_readings(temperature)
    wide = pivot_complete(readings, ["State"], "season", _one_place(exact_mean(F.col("reading"))),
                          SEASON_COLUMNS)
    coded = translate_key(wide, cities, "state", "state_code", df_col="State")
    kept = conform_keys(coded, "state_code", (airports, "region"), (arrivals, "i94addr"))
    return kept.select("state_code", *SEASON_COLUMNS.values()).distinct()


def fact_arrivals(arrivals: DataFrame, cities: DataFrame, airports: DataFrame) -> DataFrame:
    """Arrivals whose state has cities and airports; temperature is not consulted.
    ``cities`` needs only a ``state_code`` column; both filters are semi-joins."""
    return conform_keys(arrivals, "i94addr", (cities, "state_code"), (airports, "region"))


def raw_temperature_by_season(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Unrounded US readings since 2003 per state code and season (for reconciliation)."""
    kept = raw.where((F.col("Country") == F.lit(UNITED_STATES)) & (F.col("dt") >= F.lit(TEMPERATURE_SINCE))
                     & F.col("AverageTemperature").isNotNull())
    typed = kept.select(F.try_to_date(F.col("dt"), "yyyy-MM-dd").alias("dt"), "State",
                        F.col("AverageTemperature").try_cast("double").alias("AverageTemperature"))
    readings = seasonal_readings(typed)
    return translate_key(readings, cities, "state", "state_code", df_col="State")


def model_temperature_by_season(dim: DataFrame) -> DataFrame:
    """The temperature dimension as (state_code, season, model_mean) rows."""
    long = dim.unpivot(["state_code"], list(SEASON_COLUMNS.values()), "column", "model_mean")
    return long.select("state_code", F.regexp_replace("column", "AvgTemp$", "").alias("season"), "model_mean")


def correlate_arrivals(fact: DataFrame, dimensions: list[DataFrame]) -> DataFrame:
    """Per measure (each column of ``dimensions`` but ``state_code``): the states that have it
    and its Pearson correlation with their arrivals, NULL where either does not vary."""
    arrivals = fact.groupBy(F.col("i94addr").alias("state_code")).agg(F.count(F.lit(1)).cast("double").alias("arrivals"))
    found = None
    for dimension in dimensions:
        measures = [c for c in dimension.columns if c != "state_code"]
        wide = arrivals.join(dimension, "state_code", "right").select(
            "arrivals", *[F.col(c).cast("double").alias(c) for c in measures])
        # The added row without values keeps a measure that no state has.
        no_state = fact.sparkSession.range(1).select(
            *[F.lit(None).cast("double").alias(c) for c in ("arrivals", *measures)])
        long = wide.unionByName(no_state).unpivot(["arrivals"], measures, "measure", "value")
        found = long if found is None else found.unionByName(long)
    paired = F.col("arrivals").isNotNull() & F.col("value").isNotNull()
    x, y = F.when(paired, F.col("arrivals")), F.when(paired, F.col("value"))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return found.groupBy("measure").agg(F.count(x).alias("states"), F.when(varies, F.corr(x, y)).alias("correlation"))
