SELECT sessionId, count(DISTINCT userId) AS users, count(*) AS rows
FROM listen_log WHERE userId IS NOT NULL AND userId <> ''
GROUP BY sessionId HAVING count(DISTINCT userId) > 1
