-- with: staged_songs
SELECT DISTINCT song_id, title, artist_id, year, duration FROM staged_songs
