-- with: clean_airports, complete_cities, race_by_city, clean_cities, clean_temperature, clean_arrivals, arrivals_cloud, seasonal, dim_temperature
SELECT * FROM dim_temperature
