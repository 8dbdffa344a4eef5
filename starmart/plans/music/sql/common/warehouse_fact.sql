SELECT md5(CAST(e.sessionid AS VARCHAR) || strftime(make_timestamp((e.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS playid,
       make_timestamp((e.ts // 1000) * 1000000) AS start_time,
       e.userid, e.level, s.song_id AS songid, s.artist_id AS artistid, e.sessionid, e.location,
       e.useragent AS user_agent
FROM (SELECT * FROM staged_events WHERE page = 'NextSong') e
LEFT JOIN staged_songs s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
