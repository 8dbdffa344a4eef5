-- with: artists_first
SELECT * FROM artists_first
