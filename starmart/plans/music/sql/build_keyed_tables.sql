-- with: extract
SELECT 'session_item' AS table_name, count(*) AS row_count
FROM (SELECT DISTINCT sessionId, itemInSession FROM extract)
UNION ALL
SELECT 'user_session', count(*) FROM (SELECT DISTINCT userId, sessionId, itemInSession FROM extract)
UNION ALL
SELECT 'song_listener', count(*) FROM (SELECT DISTINCT song, userId FROM extract)
