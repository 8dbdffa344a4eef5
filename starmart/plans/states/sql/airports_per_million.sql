-- with: clean_airports, complete_cities, race_by_city, clean_cities, clean_temperature, clean_arrivals, arrivals_cloud, dim_airports, dim_cities
SELECT a.region AS state_code, a.totalAirport, c.total_population,
       CASE WHEN c.total_population IS NULL OR c.total_population = 0 THEN NULL
            ELSE a.totalAirport * 1000000.0 / c.total_population END AS airports_per_million
FROM dim_airports a JOIN dim_cities c ON a.region = c.state_code
