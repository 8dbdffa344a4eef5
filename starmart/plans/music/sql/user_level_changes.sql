-- with: plays
SELECT user_id, first(level ORDER BY ts, sessionId, itemInSession, level NULLS FIRST) AS first_level,
       last(level ORDER BY ts, sessionId, itemInSession, level NULLS FIRST) AS last_level,
       count(*) FILTER (WHERE changed) AS changes
FROM (SELECT TRY_CAST(userId AS INTEGER) AS user_id, ts, sessionId, itemInSession, level,
             level IS DISTINCT FROM lag(level) OVER (PARTITION BY TRY_CAST(userId AS INTEGER)
                 ORDER BY ts, sessionId, itemInSession, level NULLS FIRST)
             AND row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER)
                 ORDER BY ts, sessionId, itemInSession, level NULLS FIRST) > 1 AS changed
      FROM plays WHERE userId IS NOT NULL AND userId <> '')
GROUP BY user_id HAVING count(*) FILTER (WHERE changed) > 0
