"""Cleaning and modelling rules of the states star, on small made-up rows.

Airports, cities, temperatures and arrival records below are invented for the
tests; they describe no real place or traveller."""

from starmart.plans.states import cleaning, model
from starmart.sources import raw

AIRPORT = dict(ident="A1", type="small_airport", name="Field", elevation_ft="10", continent="NA", iso_country="US",
               iso_region="US-CA", municipality=None, gps_code=None, iata_code=None, local_code=None,
               coordinates="-120.123456, 35.55556")


def airport(**kw):
    row = dict(AIRPORT, **kw)
    return tuple(row[f.name] for f in raw.AIRPORT_CODES.fields)


def city(name, state, code, race, count):
    return (name, state, "30.5", "10", "10", "20", "3", "4", "2.5", code, race, count)


def test_clean_airports(spark):
    df = spark.createDataFrame([
        airport(), airport(ident="A2", elevation_ft=None), airport(ident="A3", type="closed"),
        airport(ident="A4", type="heliport"), airport(ident="A5", iso_region="US-U-A"),
        airport(ident="A6", iso_country="CA"),
    ], raw.AIRPORT_CODES)
    rows = {r.ident: r for r in cleaning.clean_airports(df).collect()}
    assert sorted(rows) == ["A1", "A5"]
    assert (rows["A1"].region, rows["A1"].longitude, rows["A1"].latitude) == ("CA", -120.1235, 35.5556)
    assert rows["A5"].region == "U-A"


def test_pivot_by_city_or_by_city_and_state(spark):
    df = spark.createDataFrame([city("Springs", "Ohio", "OH", "Asian", "100"),
                                city("Springs", "Iowa", "IA", "Asian", "300")], raw.CITY_DEMOGRAPHICS)
    by_city = {r.state: r.asian for r in cleaning.clean_cities(df).collect()}
    by_both = {r.state: r.asian for r in cleaning.clean_cities(df, ("city", "state")).collect()}
    assert by_city == {"Ohio": 200.0, "Iowa": 200.0}
    assert by_both == {"Ohio": 100.0, "Iowa": 300.0}


def test_temperature_dimension_needs_all_seasons(spark):
    temps = spark.createDataFrame(
        [(f"2005-{m:02d}-01", "1.25", "0.1", "Ohio", "United States") for m in range(1, 13)]
        + [(f"2005-{m:02d}-01", "2.0", "0.1", "Georgia (State)", "United States") for m in range(3, 12)]
        + [("2001-01-01", "9.0", "0.1", "Ohio", "United States"), ("2005-01-01", "9.0", "0.1", "Ohio", "Elsewhere")],
        raw.STATE_TEMPERATURE)
    cleaned = cleaning.clean_temperature(temps)
    assert cleaned.count() == 21 and cleaned.first().AverageTemperature == 1.2
    pairs = spark.createDataFrame([("Ohio", "OH"), ("Georgia", "GA")], "state string, state_code string")
    codes = spark.createDataFrame([("OH",), ("GA",)], "region string")
    arrivals = spark.createDataFrame([("OH",), ("GA",)], "i94addr string")
    dim = model.dim_temperature(cleaned, pairs, codes, arrivals).collect()
    assert [(r.state_code, r.WinterAvgTemp) for r in dim] == [("OH", 1.2)]


def test_arrivals_cloud_and_local(spark):
    cols = [f.name for f in raw.ARRIVALS.fields]

    def arrival(cicid, addr, dtaddto, dtadfile="20160401", yr=2016.0):
        row = {c: None for c in cols}
        row.update(cicid=cicid, i94yr=yr, i94mon=4.0, i94cit=101.0, i94res=101.0, i94port="NYC", arrdate=20545.0,
                   i94mode=1.0, i94addr=addr, i94bir=30.0, i94visa=2.0, count=1.0, dtadfile=dtadfile,
                   biryear=1986.0, dtaddto=dtaddto, admnum=10000001.0, visatype="B2")
        return tuple(row[c] for c in cols)

    df = spark.createDataFrame([arrival(1.0, "NY", "10292016"), arrival(2.0, "NY", "D/S"), arrival(3.0, "NY", None),
                                arrival(4.0, "ny", "10292016"), arrival(5.0, "NY", "bad"),
                                arrival(6.0, "NY", "10292016", yr=None)], raw.ARRIVALS)
    codes = spark.createDataFrame([("NY",)], "state_code string")
    cloud = {r.cicid: r for r in cleaning.clean_arrivals_cloud(df, codes).collect()}
    assert sorted(cloud) == ["1", "5", "6"]
    assert str(cloud["1"].arrdate) == "2016-04-01" and cloud["5"].dtaddto is None and cloud["1"].admnum == "10000001"
    good, bad = cleaning.clean_arrivals_local(df)
    assert sorted(r.cicid for r in good.collect()) == ["1", "3", "4"]
    assert sorted((r.cicid, r.reason) for r in bad.collect()) == [("5", "dtaddto"), ("6", "i94yr")]


def test_dim_cities_rounding_is_exact(spark):
    rows = [("A", "S", 30.25, 1, 1, 2, 1, 1, 2.5, "SS", 0.05, None, 1.0, 1.0, 1.0),
            ("B", "S", 30.0, 1, 1, 2, None, 1, 2.5, "SS", 0.1, None, 1.0, 1.0, 1.0)]
    ddl = ("city string, state string, median_age double, male_population int, female_population int, "
           "total_population int, number_of_veterans int, foreign_born int, average_household_size double, "
           "state_code string, american_indian_and_alaska_native double, asian double, "
           "black_or_african_american double, hispanic_or_latino double, white double")
    cities = spark.createDataFrame(rows, ddl)
    keys = spark.createDataFrame([("SS",)], "region string").withColumnRenamed("region", "region")
    arrivals = spark.createDataFrame([("SS",)], "i94addr string")
    r = model.dim_cities(cities, keys, arrivals).first()
    assert (r.median_age, r.american_indian_and_alaska_native, r.asian, r.number_of_veterans) == (30.1, 0.2, None, 1)
