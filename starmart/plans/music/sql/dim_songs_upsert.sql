-- with: songs_first
SELECT * FROM songs_first
