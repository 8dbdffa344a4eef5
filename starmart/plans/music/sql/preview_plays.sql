-- with: plays
SELECT ts, userId, sessionId, itemInSession, song FROM plays
ORDER BY ts, sessionId, itemInSession, log_file, userId, song LIMIT 5
