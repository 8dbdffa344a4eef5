SELECT TRY_CAST(userId AS INTEGER) AS user_id, sessionId AS session_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       epoch_ms(min(ts)) AS first_event, epoch_ms(max(ts)) AS last_event,
       (max(ts) - min(ts)) / 1000.0 AS seconds
FROM listen_log WHERE userId IS NOT NULL AND userId <> ''
GROUP BY 1, 2
