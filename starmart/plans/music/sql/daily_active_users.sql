SELECT CAST(epoch_ms(ts) AS DATE) AS day,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS paid_plays
FROM listen_log GROUP BY ALL
