SELECT song, userId, firstName, lastName FROM (
  SELECT *, row_number() OVER (PARTITION BY song, userId
      ORDER BY log_file DESC NULLS LAST, ts DESC NULLS LAST, firstName NULLS FIRST, lastName NULLS FIRST) AS rn
  FROM extract) WHERE rn = 1
