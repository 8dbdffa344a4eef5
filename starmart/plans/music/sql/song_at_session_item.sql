-- with: extract, session_item
SELECT t.* FROM session_item t
JOIN (SELECT sessionId, itemInSession FROM extract GROUP BY ALL
      ORDER BY count(*) DESC, sessionId, itemInSession LIMIT 1) k USING (sessionId, itemInSession)
