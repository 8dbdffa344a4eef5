SELECT artist_name AS name, count(DISTINCT artist_id) AS artist_ids, min(artist_id) AS first_artist_id,
       max(artist_id) AS last_artist_id, count(*) AS song_records
FROM song_files GROUP BY artist_name HAVING count(DISTINCT artist_id) > 1
