SELECT sessionId, itemInSession, artist, song, length FROM (
  SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession
      ORDER BY log_file DESC NULLS LAST, ts DESC NULLS LAST, artist NULLS FIRST, song NULLS FIRST,
               length NULLS FIRST) AS rn
  FROM extract) WHERE rn = 1
