-- with: clean_airports, complete_cities, race_by_city, clean_cities, clean_temperature, clean_arrivals, arrivals_cloud, dim_airports
SELECT * FROM dim_airports
