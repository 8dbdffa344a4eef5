SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM (SELECT * FROM (
        SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender,
               row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER)
                   ORDER BY ts, sessionId, itemInSession, firstName NULLS FIRST, lastName NULLS FIRST,
                            gender NULLS FIRST) AS rn
        FROM plays WHERE userId IS NOT NULL AND userId <> '') WHERE rn = 1) f
JOIN (SELECT * FROM (
        SELECT TRY_CAST(userId AS INTEGER) AS user_id, level,
               row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER)
                   ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level NULLS FIRST) AS rn
        FROM plays WHERE userId IS NOT NULL AND userId <> '') WHERE rn = 1) l
USING (user_id)
