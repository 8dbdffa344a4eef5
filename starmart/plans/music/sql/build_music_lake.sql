-- with: plays, songs_first, artists_first, catalog
SELECT row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession, c.song_id, p.log_file,
                          p.userId NULLS FIRST, p.level NULLS FIRST, c.artist_id NULLS FIRST,
                          p.location NULLS FIRST, p.userAgent NULLS FIRST) - 1 AS songplay_id,
       epoch_ms(p.ts) AS start_time, TRY_CAST(NULLIF(p.userId, '') AS INTEGER) AS user_id, p.level,
       c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
FROM plays p JOIN catalog c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
