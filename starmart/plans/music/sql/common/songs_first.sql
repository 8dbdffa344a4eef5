SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id
      ORDER BY file_name, title, artist_id, year, duration) AS rn
  FROM song_files) WHERE rn = 1
