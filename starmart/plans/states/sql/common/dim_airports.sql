SELECT region, count(ident) AS totalAirport FROM clean_airports
WHERE region IN (SELECT state_code FROM clean_cities) AND region IN (SELECT i94addr FROM arrivals_cloud)
GROUP BY region
