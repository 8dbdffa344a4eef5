-- with: plays
SELECT p.ts, p.sessionId, p.itemInSession, TRY_CAST(NULLIF(p.userId, '') AS INTEGER) AS user_id,
       b.song_id, b.artist_id, b.seconds_off
FROM plays p LEFT JOIN (
  SELECT d.song, d.artist, d.length, s.song_id, s.artist_id, round(abs(s.duration - d.length), 5) AS seconds_off
  FROM (SELECT DISTINCT song, artist, length FROM plays) d
  JOIN song_files s ON lower(trim(s.title)) = lower(trim(d.song)) AND lower(trim(s.artist_name)) = lower(trim(d.artist))
    AND round(abs(s.duration - d.length), 5) <= 1
  QUALIFY row_number() OVER (PARTITION BY d.song, d.artist, d.length
    ORDER BY round(abs(s.duration - d.length), 5), s.song_id, s.artist_id) = 1
) b ON b.song = p.song AND b.artist = p.artist AND b.length = p.length
