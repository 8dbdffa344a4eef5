SELECT user_id, CAST(version AS INTEGER) AS version, firstName AS first_name, lastName AS last_name, gender, level,
       make_timestamp(min(ts) * 1000) AS valid_from,
       lead(make_timestamp(min(ts) * 1000)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, count(*) AS plays
FROM (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY place) AS version
      FROM (SELECT *, CASE WHEN place > 1 AND lag(who) OVER (PARTITION BY user_id ORDER BY place) = who THEN 0 ELSE 1 END AS starts
            FROM (SELECT *, CAST(userId AS INTEGER) AS user_id,
                         concat_ws('|', coalesce('=' || firstName, '-'), coalesce('=' || lastName, '-'),
                                   coalesce('=' || gender, '-'), coalesce('=' || level, '-')) AS who,
                         row_number() OVER (PARTITION BY CAST(userId AS INTEGER) ORDER BY ts, sessionId NULLS FIRST,
                           itemInSession NULLS FIRST, level NULLS FIRST, firstName NULLS FIRST, lastName NULLS FIRST,
                           gender NULLS FIRST) AS place
                  FROM plays WHERE userId <> '')))
GROUP BY user_id, version, firstName, lastName, gender, level
