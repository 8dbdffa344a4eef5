WITH events AS (SELECT DISTINCT * EXCLUDE (log_file) FROM listen_log),
heard AS (SELECT * FROM events WHERE page = 'NextSong'),
given AS (SELECT row_number() OVER () AS id, * FROM events WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
credited AS (
  SELECT g.page, p.song, p.artist
  FROM given g JOIN heard p ON p.userId = g.userId AND p.sessionId = g.sessionId AND p.ts <= g.ts
  QUALIFY row_number() OVER (PARTITION BY g.id ORDER BY p.ts DESC, p.itemInSession DESC NULLS LAST, p.song DESC NULLS LAST,
                             p.artist DESC NULLS LAST) = 1)
SELECT song, artist, count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (page = 'Add to Playlist') AS playlist_adds
FROM (SELECT page, song, artist FROM heard UNION ALL SELECT page, song, artist FROM credited)
GROUP BY song, artist
