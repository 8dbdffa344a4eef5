-- with: plays
SELECT time_id, t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(week(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year,
       CAST(dayofweek(t) + 1 AS INTEGER) AS weekday
FROM (SELECT row_number() OVER (ORDER BY ts) - 1 AS time_id, epoch_ms(ts) AS t
      FROM (SELECT DISTINCT ts FROM plays))
