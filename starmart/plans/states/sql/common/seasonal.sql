SELECT CASE State WHEN 'Georgia (State)' THEN 'Georgia' WHEN 'District Of Columbia' THEN 'District of Columbia'
                  ELSE State END AS State,
       CASE WHEN month(dt) IN (3, 4, 5) THEN 'Spring' WHEN month(dt) IN (6, 7, 8) THEN 'Summer'
            WHEN month(dt) IN (9, 10, 11) THEN 'Fall' ELSE 'Winter' END AS season,
       AverageTemperature AS reading
FROM clean_temperature
