-- with: clean_airports, complete_cities, race_by_city, clean_cities, clean_temperature, clean_arrivals, arrivals_cloud, fact_cloud, dim_airports, dim_cities, seasonal, dim_temperature
SELECT measure, count(value) AS states,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT CASE WHEN value IS NOT NULL THEN arrivals END) > 1
            THEN corr(arrivals, value) END AS correlation
FROM (SELECT region AS state_code, 'totalAirport' AS measure, CAST(totalAirport AS DOUBLE) AS value FROM dim_airports
      UNION ALL
      SELECT state_code, measure, value FROM (
        UNPIVOT dim_cities ON COLUMNS(* EXCLUDE (state_code)) INTO NAME measure VALUE value)
      UNION ALL
      SELECT state_code, measure, value FROM (
        UNPIVOT dim_temperature ON COLUMNS(* EXCLUDE (state_code)) INTO NAME measure VALUE value))
JOIN (SELECT i94addr AS state_code, count(*) AS arrivals FROM fact_cloud GROUP BY i94addr) USING (state_code)
GROUP BY measure
