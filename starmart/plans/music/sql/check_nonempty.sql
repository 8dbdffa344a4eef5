-- with: staged_events, staged_songs, warehouse_fact
SELECT table_name, row_count, row_count > 0 AS passed FROM (
  SELECT 'staging_events' AS table_name, (SELECT count(*) FROM staged_events) AS row_count
  UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM staged_songs)
  UNION ALL SELECT 'songplays', (SELECT count(*) FROM warehouse_fact)
  UNION ALL SELECT 'users', (SELECT count(*) FROM (SELECT DISTINCT userid, firstname, lastname, gender, level
                                                  FROM staged_events WHERE page = 'NextSong'))
  UNION ALL SELECT 'songs', (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration
                                                  FROM staged_songs))
  UNION ALL SELECT 'artists', (SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location,
                                                    artist_latitude, artist_longitude FROM staged_songs))
  UNION ALL SELECT 'time', (SELECT count(*) FROM warehouse_fact))
