-- with: plays
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, level, count(*) AS plays FROM plays GROUP BY ALL
