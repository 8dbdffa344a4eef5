-- with: plays, songs_first, artists_first, catalog, upsert_fact
SELECT * FROM upsert_fact
