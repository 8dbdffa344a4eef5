SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id
      ORDER BY file_name, artist_name, artist_location, artist_latitude NULLS FIRST,
               artist_longitude NULLS FIRST) AS rn
  FROM song_files) WHERE rn = 1
