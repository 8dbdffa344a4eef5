SELECT artist, auth, firstName AS firstname, gender, itemInSession AS iteminsession, lastName AS lastname,
       CAST(round(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
       CAST(round(registration) AS DECIMAL(18,0)) AS registration, sessionId AS sessionid, song, status, ts,
       userAgent AS useragent, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS userid
FROM listen_log
