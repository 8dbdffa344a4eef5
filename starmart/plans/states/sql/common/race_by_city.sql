SELECT city,
       avg(TRY_CAST(count AS DOUBLE)) FILTER (WHERE race = 'American Indian and Alaska Native')
         AS american_indian_and_alaska_native,
       avg(TRY_CAST(count AS DOUBLE)) FILTER (WHERE race = 'Asian') AS asian,
       avg(TRY_CAST(count AS DOUBLE)) FILTER (WHERE race = 'Black or African-American') AS black_or_african_american,
       avg(TRY_CAST(count AS DOUBLE)) FILTER (WHERE race = 'Hispanic or Latino') AS hispanic_or_latino,
       avg(TRY_CAST(count AS DOUBLE)) FILTER (WHERE race = 'White') AS white
FROM complete_cities GROUP BY city
