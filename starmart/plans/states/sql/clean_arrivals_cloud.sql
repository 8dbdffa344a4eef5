-- with: complete_cities, race_by_city, clean_cities, clean_arrivals, arrivals_cloud
SELECT * FROM arrivals_cloud
