-- with: plays
SELECT p.song, p.artist, count(*) AS plays, count(DISTINCT p.length) AS lengths,
       min(n.min_duration) AS min_duration, max(n.max_duration) AS max_duration
FROM plays p
JOIN (SELECT title, artist_name, min(duration) AS min_duration, max(duration) AS max_duration
      FROM song_files GROUP BY ALL) n ON p.song = n.title AND p.artist = n.artist_name
WHERE NOT EXISTS (SELECT 1 FROM song_files s
                  WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length)
GROUP BY p.song, p.artist
