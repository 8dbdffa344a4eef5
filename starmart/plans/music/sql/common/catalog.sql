SELECT s.song_id, s.title, s.duration, s.year, s.artist_id, a.name AS artist_name, a.location AS artist_location
FROM songs_first s JOIN artists_first a USING (artist_id)
