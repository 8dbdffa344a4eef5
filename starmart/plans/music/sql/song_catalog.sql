-- with: songs_first, artists_first, catalog
SELECT * FROM catalog
