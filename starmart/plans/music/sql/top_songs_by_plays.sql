-- with: plays, songs_first, artists_first, catalog, upsert_fact
SELECT CAST(row_number() OVER (ORDER BY n DESC, song_id) AS INTEGER) AS rank, song_id, c.title, c.artist_name,
       n AS plays
FROM (SELECT song_id, count(*) AS n FROM upsert_fact WHERE song_id IS NOT NULL GROUP BY song_id
      ORDER BY n DESC, song_id LIMIT 10) t
LEFT JOIN catalog c USING (song_id)
