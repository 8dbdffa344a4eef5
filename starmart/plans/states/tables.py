"""States results computed from raw tables under a root folder.

Every function takes ``(spark, root)``; ``root`` holds ``arrivals.parquet``,
``airport_codes.parquet``, ``city_demographics.parquet`` and
``state_temperature.parquet``. The star pieces are those of the cloud job unless
the name says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.aggregate import key_summary
from starmart.operators.ordering import presence_flags, sorted_domain
from starmart.plans.states import cleaning, jobs, layouts, model
from starmart.quality import checks
from starmart.quality.differences import table_differences
from starmart.quality.profile import any_missing
from starmart.session import use_job_settings, work_dir
from starmart.sinks.files import create_table_as, write_csv, write_parquet
from starmart.sources.files import read_written_csv
from starmart.sources import raw


class _Star:
    """Cleaned sources and star pieces of the cloud job, built lazily."""

    def __init__(self, spark: SparkSession, root: str):
        use_job_settings(spark)
        self.spark = spark
        self.raw = {n: raw.load(spark, root, n) for n in raw.STATES_TABLES}
        self.airports = cleaning.clean_airports(self.raw["airport_codes"])
        self.cities = cleaning.clean_cities(self.raw["city_demographics"])
        # Key sets for semi-joins: the same codes as the cleaned cities, without the pivot.
        self.city_codes = cleaning.city_state_codes(self.raw["city_demographics"])
        self.city_pairs = cleaning.city_state_pairs(self.raw["city_demographics"])
        self.temperature = cleaning.clean_temperature(self.raw["state_temperature"])
        self.arrivals = cleaning.clean_arrivals_cloud(self.raw["arrivals"], self.city_codes)

    def dim_airports(self) -> DataFrame:
        return model.dim_airports(self.airports, self.city_codes, self.arrivals)

    def dim_cities(self) -> DataFrame:
        return model.dim_cities(self.cities, self.airports, self.arrivals)

    def dim_temperature(self) -> DataFrame:
        return model.dim_temperature(self.temperature, self.city_pairs, self.airports, self.arrivals)

    def fact(self) -> DataFrame:
        return model.fact_arrivals(self.arrivals, self.city_codes, self.airports)


def _written(spark: SparkSession, label: str, df: DataFrame, csv: bool = False) -> DataFrame:
    out = work_dir(spark, label)
    if csv:
        write_csv(df, out, header=False)
        return read_written_csv(spark, out, df.schema, header=False)
    write_parquet(df, out)
    return spark.read.parquet(out)


# Cleaning ------------------------------------------------------------------------

def clean_airports(spark, root):
    s = _Star(spark, root)
    return _written(spark, "clean_airports", s.airports, csv=True)


def clean_cities(spark, root):
    s = _Star(spark, root)
    return _written(spark, "clean_cities", s.cities, csv=True)


def clean_cities_by_city_state(spark, root):
    use_job_settings(spark)
    return cleaning.clean_cities(raw.load(spark, root, "city_demographics"), pivot_key=("city", "state"))


def clean_temperature(spark, root):
    s = _Star(spark, root)
    return _written(spark, "clean_temperature", s.temperature, csv=True)


def clean_arrivals_cloud(spark, root):
    s = _Star(spark, root)
    return _written(spark, "clean_arrivals", s.arrivals)


def clean_arrivals_local(spark, root):
    use_job_settings(spark)
    good, bad = cleaning.clean_arrivals_local(raw.load(spark, root, "arrivals"))
    out = work_dir(spark, "clean_arrivals_local")
    write_parquet(bad, f"{out}/rejected")
    write_parquet(good, f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


# Star ---------------------------------------------------------------------------

def _created(spark: SparkSession, label: str, df: DataFrame) -> DataFrame:
    """Create a table from the query (skipped if it exists) and read it back."""
    out = work_dir(spark, label)
    create_table_as(df, out, if_not_exists=True)
    return spark.read.parquet(out)


def dim_airports(spark, root):
    return _created(spark, "dim_airports", _Star(spark, root).dim_airports())


def dim_cities(spark, root):
    return _created(spark, "dim_cities", _Star(spark, root).dim_cities())


def dim_temperature(spark, root):
    return _created(spark, "dim_temperature", _Star(spark, root).dim_temperature())


def build_states_star_cloud(spark, root):
    paths = jobs.run_states_star_cloud(spark, root, work_dir(spark, "states_cloud"))
    return spark.read.parquet(paths["fact_immigration"])


def refresh_states_star_monthly(spark, root):
    """The fact after every month's arrivals were merged into it."""
    paths = jobs.refresh_states_star(spark, root, work_dir(spark, "states_monthly"))
    return jobs.read_monthly_fact(spark, paths["fact_immigration"])


def build_states_star_local(spark, root):
    paths = jobs.run_states_star_local(spark, root, work_dir(spark, "states_local"))
    return spark.read.parquet(paths["fact_immigration"])


def refresh_arrivals_dashboard(spark, root):
    """Counts per state, day and purpose after two loads: the later half of the daily deliveries, then the earlier one."""
    use_job_settings(spark)
    days = [row[0] for row in raw.load(spark, root, "arrivals").select("dtadfile").distinct().orderBy(F.desc("dtadfile")).collect()]
    out = work_dir(spark, "arrivals_dashboard")
    for part in (days[:len(days) // 2], days[len(days) // 2:]):
        path = jobs.refresh_arrivals_dashboard(spark, root, out, part)
    return jobs.read_arrivals_dashboard(spark, path)


def states_star_differences(spark, root):
    """Arrivals on which the facts of the single-site and the cluster job disagree."""
    local, cloud = build_states_star_local(spark, root), build_states_star_cloud(spark, root)
    return table_differences(local, cloud, ("local", "cloud")).select("cicid", "side", "surplus")


def arrivals_clustered_layout(spark, root):
    """Files that a lookup of one state, port or day must read in the clustered fact."""
    columns = ["i94addr", "i94port", "arrdate"]
    stored = layouts.write_clustered(build_states_star_cloud(spark, root), work_dir(spark, "arrivals_clustered"), columns)
    return layouts.files_per_lookup(stored, columns)


# Reports and checks -----------------------------------------------------------------

def check_references(spark, root):
    s = _Star(spark, root)
    return checks.check_references(s.fact(), "i94addr", {
        "airports_region": (s.dim_airports(), "region"),
        "cities_state_code": (s.dim_cities(), "state_code"),
        "temperature_state_code": (s.dim_temperature(), "state_code"),
    })


def reconcile_temperature(spark, root):
    """Per state code and season: raw (unrounded) reading count and mean beside the
    dimension's value and their difference."""
    s = _Star(spark, root)
    dim = s.dim_temperature()
    raw_side = model.raw_temperature_by_season(s.raw["state_temperature"], s.city_pairs)
    report = checks.reconcile(raw_side, model.model_temperature_by_season(dim), ["state_code", "season"],
                              "reading", "model_mean")
    return report.select("state_code", "season", F.col("raw_rows").cast("long").alias("raw_rows"), "raw_mean",
                         "model_mean", "difference")


def state_key_difference(spark, root):
    """State codes missing from at least one of cities, airports and raw arrivals."""
    s = _Star(spark, root)
    flags = presence_flags({
        "cities": s.city_codes,
        "airports": s.airports.select("region"),
        "arrivals": s.raw["arrivals"].select("i94addr"),
    })
    return flags.where(~(F.col("in_cities") & F.col("in_airports") & F.col("in_arrivals")))


def arrival_state_codes(spark, root):
    use_job_settings(spark)
    return sorted_domain(raw.load(spark, root, "arrivals"), "i94addr")


def arrival_state_summary(spark, root):
    use_job_settings(spark)
    return key_summary(raw.load(spark, root, "arrivals"), "i94addr")


def arrivals_by_month_and_visa(spark, root):
    fact = _Star(spark, root).fact()
    return fact.groupBy("i94mon", "i94visa").agg(F.count(F.lit(1)).alias("arrivals"))


def arrivals_by_state_profile(spark, root):
    """Arrivals per state beside airports, population and winter and summer temperature."""
    s = _Star(spark, root)
    per_state = s.fact().groupBy(F.col("i94addr").alias("state_code")).agg(F.count(F.lit(1)).alias("arrivals"))
    airports = s.dim_airports().select(F.col("region").alias("state_code"), "totalAirport")
    cities = s.dim_cities().select("state_code", "total_population")
    temps = s.dim_temperature().select("state_code", "WinterAvgTemp", "SummerAvgTemp")
    return per_state.join(airports, "state_code", "left").join(cities, "state_code", "left") \
        .join(temps, "state_code", "left") \
        .select("state_code", "arrivals", "totalAirport", "total_population", "WinterAvgTemp", "SummerAvgTemp")


def airports_per_million(spark, root):
    s = _Star(spark, root)
    airports = s.dim_airports().select(F.col("region").alias("state_code"), "totalAirport")
    cities = s.dim_cities().select("state_code", "total_population")
    joined = airports.join(cities, "state_code", "inner")
    pop = F.col("total_population")
    return joined.select(
        "state_code", "totalAirport", "total_population",
        F.when(pop.isNull() | (pop == 0), None)
         .otherwise(F.col("totalAirport") * F.lit(1_000_000.0) / pop).alias("airports_per_million"),
    )


def arrivals_correlations(spark, root):
    """Correlation over the states between arrivals and each measure of the dimensions."""
    s = _Star(spark, root)
    return model.correlate_arrivals(s.fact(), [s.dim_airports().withColumnRenamed("region", "state_code"),
                                               s.dim_cities(), s.dim_temperature()])


def incomplete_rows(spark, root):
    use_job_settings(spark)
    cities = raw.load(spark, root, "city_demographics")
    return cities.where(any_missing(cities))


def rejected_arrivals(spark, root):
    """Arrivals that strict (single-site) parsing sets aside, with the first failing
    column, so they can be corrected at the source rather than silently dropped."""
    use_job_settings(spark)
    _, bad = cleaning.clean_arrivals_local(raw.load(spark, root, "arrivals"))
    return bad.select("cicid", "i94addr", "dtadfile_text", "dtaddto_text", "reason")


def arrivals_by_port_and_mode(spark, root):
    """Arrivals in the fact per port of entry and travel mode (1 air, 2 sea, 3 land,
    9 not reported, kept as codes)."""
    fact = _Star(spark, root).fact()
    return fact.groupBy("i94port", "i94mode").agg(F.count(F.lit(1)).alias("arrivals"))
