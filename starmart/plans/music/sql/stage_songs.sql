-- with: staged_songs
SELECT * FROM staged_songs
