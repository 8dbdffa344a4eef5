SELECT 'song_files' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM song_files)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM song_files)) AS duplicate_rows
FROM song_files
UNION ALL
SELECT 'listen_log' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM listen_log)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listen_log)) AS duplicate_rows
FROM listen_log
UNION ALL
SELECT 'arrivals' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM arrivals)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM arrivals)) AS duplicate_rows
FROM arrivals
UNION ALL
SELECT 'airport_codes' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM airport_codes)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM airport_codes)) AS duplicate_rows
FROM airport_codes
UNION ALL
SELECT 'city_demographics' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM city_demographics)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM city_demographics)) AS duplicate_rows
FROM city_demographics
UNION ALL
SELECT 'state_temperature' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM state_temperature)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM state_temperature)) AS duplicate_rows
FROM state_temperature
