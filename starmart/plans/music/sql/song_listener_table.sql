-- with: extract, song_listener
SELECT * FROM song_listener
