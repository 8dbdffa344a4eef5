-- with: clean_airports, complete_cities, race_by_city, clean_cities, clean_temperature, clean_arrivals, arrivals_cloud, fact_cloud
SELECT DISTINCT ON (cicid) * FROM fact_cloud
