-- with: plays, songs_first, artists_first, catalog, upsert_fact
SELECT CAST(row_number() OVER (ORDER BY n DESC, artist_id) AS INTEGER) AS rank, artist_id, a.name, n AS plays,
       listeners
FROM (SELECT artist_id, count(*) AS n, count(DISTINCT user_id) AS listeners FROM upsert_fact
      WHERE artist_id IS NOT NULL GROUP BY artist_id ORDER BY n DESC, artist_id LIMIT 10) t
LEFT JOIN artists_first a USING (artist_id)
