-- with: clean_airports, complete_cities, race_by_city, clean_cities, clean_arrivals, arrivals_local
SELECT * FROM arrivals_local
WHERE i94addr IN (SELECT state_code FROM clean_cities) AND i94addr IN (SELECT region FROM clean_airports)
