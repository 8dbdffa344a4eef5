SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song,
       TRY_CAST(NULLIF(userId, '') AS INTEGER) AS userId, log_file, ts
FROM listen_log WHERE artist IS NOT NULL AND artist <> ''
