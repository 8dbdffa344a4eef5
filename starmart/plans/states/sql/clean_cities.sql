-- with: complete_cities, race_by_city, clean_cities
SELECT * FROM clean_cities
