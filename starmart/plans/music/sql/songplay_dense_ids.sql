-- with: plays
SELECT row_number() OVER (ORDER BY log_file >= 'log_data/2018/12/', ts, sessionId, itemInSession, log_file) - 1
         AS songplay_id,
       ts, sessionId, itemInSession, log_file
FROM plays
