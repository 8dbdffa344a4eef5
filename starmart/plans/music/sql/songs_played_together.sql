-- with: plays
SELECT a.song, a.artist, CAST(row_number() OVER (PARTITION BY a.song, a.artist ORDER BY count(*) DESC, b.song, b.artist) AS INTEGER) AS rank,
       b.song AS other_song, b.artist AS other_artist, count(*) AS sessions
FROM (SELECT DISTINCT userId, sessionId, song, artist FROM plays WHERE song IS NOT NULL AND artist IS NOT NULL) a
JOIN (SELECT DISTINCT userId, sessionId, song, artist FROM plays WHERE song IS NOT NULL AND artist IS NOT NULL) b
  ON a.userId = b.userId AND a.sessionId = b.sessionId AND (a.song <> b.song OR a.artist <> b.artist)
GROUP BY a.song, a.artist, b.song, b.artist
QUALIFY rank <= 10
