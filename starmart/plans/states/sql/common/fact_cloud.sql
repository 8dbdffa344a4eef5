SELECT * FROM arrivals_cloud
WHERE i94addr IN (SELECT state_code FROM clean_cities) AND i94addr IN (SELECT region FROM clean_airports)
