-- with: clean_airports, complete_cities, race_by_city, clean_cities, clean_temperature, clean_arrivals, arrivals_cloud, fact_cloud, dim_airports, dim_cities, seasonal, dim_temperature
SELECT f.i94addr, a.region AS airports_region, c.state_code AS cities_state_code,
       t.state_code AS temperature_state_code
FROM (SELECT DISTINCT i94addr FROM fact_cloud WHERE i94addr IS NOT NULL) f
LEFT JOIN dim_airports a ON a.region = f.i94addr
LEFT JOIN dim_cities c ON c.state_code = f.i94addr
LEFT JOIN dim_temperature t ON t.state_code = f.i94addr
