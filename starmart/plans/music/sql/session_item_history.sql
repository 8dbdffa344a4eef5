-- with: extract
SELECT sessionId, itemInSession, CAST(row_number() OVER w AS INTEGER) AS write_no, log_file, ts, userId AS user_id,
       artist, song, length, lead(1) OVER w IS NOT NULL AS replaced
FROM extract
WINDOW w AS (PARTITION BY sessionId, itemInSession ORDER BY log_file NULLS FIRST, ts NULLS FIRST,
             artist DESC NULLS LAST, song DESC NULLS LAST, length DESC NULLS LAST, userId NULLS FIRST)
