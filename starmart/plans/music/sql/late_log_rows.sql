SELECT log_file, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', CAST(epoch_ms(ts) AS DATE),
                                        CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})-events\.json$', 1) AS DATE)) > 0)
         AS late_rows,
       greatest(max(date_diff('day', CAST(epoch_ms(ts) AS DATE),
                              CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})-events\.json$', 1) AS DATE))), 0)
         AS max_delay_days
FROM listen_log GROUP BY log_file
