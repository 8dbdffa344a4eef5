-- with: clean_airports, complete_cities, race_by_city, clean_cities, clean_temperature, clean_arrivals, arrivals_local, arrivals_cloud, fact_cloud
SELECT cicid, CASE WHEN n > 0 THEN 'local' ELSE 'cloud' END AS side, abs(n) AS surplus
FROM (SELECT * EXCLUDE (sign), sum(sign) AS n
      FROM (SELECT *, 1 AS sign FROM arrivals_local
            WHERE i94addr IN (SELECT state_code FROM clean_cities) AND i94addr IN (SELECT region FROM clean_airports)
            UNION ALL SELECT *, -1 FROM fact_cloud)
      GROUP BY ALL)
WHERE n <> 0
