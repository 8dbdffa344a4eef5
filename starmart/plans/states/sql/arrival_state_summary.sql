SELECT count(*) AS row_count, count(i94addr) AS filled, count(DISTINCT i94addr) AS distinct_codes,
       min(i94addr) AS min_code, max(i94addr) AS max_code
FROM arrivals
