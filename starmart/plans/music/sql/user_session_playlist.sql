-- with: extract, user_session
SELECT t.itemInSession, t.artist, t.song, t.firstName, t.lastName FROM user_session t
JOIN (SELECT userId, sessionId FROM extract WHERE userId IS NOT NULL GROUP BY ALL
      ORDER BY count(*) DESC, userId, sessionId LIMIT 1) k USING (userId, sessionId)
ORDER BY t.itemInSession
