SELECT userId, sessionId, itemInSession, artist, song, firstName, lastName FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession
      ORDER BY log_file DESC NULLS LAST, ts DESC NULLS LAST, artist NULLS FIRST, song NULLS FIRST,
               firstName NULLS FIRST, lastName NULLS FIRST) AS rn
  FROM extract) WHERE rn = 1
