SELECT row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession, p.log_file, p.userId NULLS FIRST,
                          u.song_id NULLS FIRST, u.artist_id NULLS FIRST, p.location NULLS FIRST,
                          p.userAgent NULLS FIRST) AS songplay_id,
       epoch_ms(p.ts) AS start_time,
       TRY_CAST(NULLIF(p.userId, '') AS INTEGER) AS user_id,
       u.song_id, u.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p
LEFT JOIN (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY title, artist_name, duration ORDER BY song_id, artist_id) AS rn
    FROM catalog) WHERE rn = 1) u
  ON p.song = u.title AND p.artist = u.artist_name AND p.length = u.duration
