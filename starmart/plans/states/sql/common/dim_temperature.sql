SELECT DISTINCT p.state_code, w.FallAvgTemp, w.SummerAvgTemp, w.SpringAvgTemp, w.WinterAvgTemp
FROM (SELECT State,
             CAST(round(avg(CAST(reading AS DECIMAL(38,10))) FILTER (WHERE season = 'Fall'), 1) AS DOUBLE) AS FallAvgTemp,
             CAST(round(avg(CAST(reading AS DECIMAL(38,10))) FILTER (WHERE season = 'Summer'), 1) AS DOUBLE) AS SummerAvgTemp,
             CAST(round(avg(CAST(reading AS DECIMAL(38,10))) FILTER (WHERE season = 'Spring'), 1) AS DOUBLE) AS SpringAvgTemp,
             CAST(round(avg(CAST(reading AS DECIMAL(38,10))) FILTER (WHERE season = 'Winter'), 1) AS DOUBLE) AS WinterAvgTemp
      FROM seasonal GROUP BY State) w
JOIN (SELECT DISTINCT state, state_code FROM clean_cities) p ON w.State = p.state
WHERE w.FallAvgTemp IS NOT NULL AND w.SummerAvgTemp IS NOT NULL AND w.SpringAvgTemp IS NOT NULL
  AND w.WinterAvgTemp IS NOT NULL
  AND p.state_code IN (SELECT region FROM clean_airports) AND p.state_code IN (SELECT i94addr FROM arrivals_cloud)
