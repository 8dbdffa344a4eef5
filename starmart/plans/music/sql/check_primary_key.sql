-- with: staged_events, staged_songs, warehouse_fact
SELECT table_name,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS BIGINT) AS key_rows,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicate_keys,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0) = 0 AND count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0
         AS passed
FROM (
  SELECT 'songplays' AS table_name, CAST(playid AS VARCHAR) AS k, count(*) AS n FROM warehouse_fact GROUP BY 2
  UNION ALL
  SELECT 'users', CAST(userid AS VARCHAR), count(*) FROM (
      SELECT DISTINCT userid, firstname, lastname, gender, level FROM staged_events WHERE page = 'NextSong')
  GROUP BY 2
  UNION ALL
  SELECT 'songs', song_id, count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration
                                          FROM staged_songs) GROUP BY 2
  UNION ALL
  SELECT 'artists', artist_id, count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location,
                                              artist_latitude, artist_longitude FROM staged_songs) GROUP BY 2
  UNION ALL
  SELECT 'time', CAST(start_time AS VARCHAR), count(*) FROM warehouse_fact GROUP BY 2)
GROUP BY table_name
