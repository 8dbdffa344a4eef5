SELECT sessionId AS sessionid, itemInSession AS iteminsession, ts, page, 2 * count(*) AS copies
FROM listen_log WHERE log_file = 'log_data/2018/11/2018-11-15-events.json'
GROUP BY ALL
