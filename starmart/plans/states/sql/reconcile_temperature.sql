-- with: clean_airports, complete_cities, race_by_city, clean_cities, clean_temperature, clean_arrivals, arrivals_cloud, seasonal, dim_temperature
SELECT d.state_code, d.season, coalesce(r.raw_rows, 0) AS raw_rows, r.raw_mean, d.model_mean,
       d.model_mean - r.raw_mean AS difference
FROM (UNPIVOT dim_temperature ON FallAvgTemp AS 'Fall', SummerAvgTemp AS 'Summer', SpringAvgTemp AS 'Spring',
      WinterAvgTemp AS 'Winter' INTO NAME season VALUE model_mean) d
LEFT JOIN (
  SELECT p.state_code, s.season, count(*) AS raw_rows, avg(s.reading) AS raw_mean
  FROM (SELECT CASE State WHEN 'Georgia (State)' THEN 'Georgia' WHEN 'District Of Columbia' THEN 'District of Columbia'
                          ELSE State END AS State,
               CASE WHEN month(CAST(dt AS DATE)) IN (3, 4, 5) THEN 'Spring'
                    WHEN month(CAST(dt AS DATE)) IN (6, 7, 8) THEN 'Summer'
                    WHEN month(CAST(dt AS DATE)) IN (9, 10, 11) THEN 'Fall' ELSE 'Winter' END AS season,
               TRY_CAST(AverageTemperature AS DOUBLE) AS reading
        FROM state_temperature
        WHERE Country = 'United States' AND dt >= '2003-01-01' AND AverageTemperature IS NOT NULL) s
  JOIN (SELECT DISTINCT state, state_code FROM clean_cities) p ON s.State = p.state
  GROUP BY ALL) r ON r.state_code = d.state_code AND r.season = d.season
