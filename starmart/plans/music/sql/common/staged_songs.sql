SELECT num_songs, artist_id, artist_name,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
       CAST(round(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
       artist_location, song_id, title, CAST(round(duration) AS DECIMAL(18,0)) AS duration, year
FROM song_files
