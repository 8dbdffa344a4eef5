-- with: plays
SELECT song, artist, length, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users
FROM plays p
WHERE NOT EXISTS (SELECT 1 FROM song_files s
                  WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length)
GROUP BY ALL
