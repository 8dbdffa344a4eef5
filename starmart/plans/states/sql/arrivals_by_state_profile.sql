-- with: clean_airports, complete_cities, race_by_city, clean_cities, clean_temperature, clean_arrivals, arrivals_cloud, fact_cloud, dim_airports, dim_cities, seasonal, dim_temperature
SELECT f.i94addr AS state_code, f.arrivals, a.totalAirport, c.total_population, t.WinterAvgTemp, t.SummerAvgTemp
FROM (SELECT i94addr, count(*) AS arrivals FROM fact_cloud GROUP BY i94addr) f
LEFT JOIN dim_airports a ON a.region = f.i94addr
LEFT JOIN dim_cities c ON c.state_code = f.i94addr
LEFT JOIN dim_temperature t ON t.state_code = f.i94addr
