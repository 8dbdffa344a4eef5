-- with: complete_cities, race_by_city_state
SELECT DISTINCT c.city, c.state, TRY_CAST(c.median_age AS DOUBLE) AS median_age,
       TRY_CAST(trunc(TRY_CAST(c.male_population AS DOUBLE)) AS INTEGER) AS male_population,
       TRY_CAST(trunc(TRY_CAST(c.female_population AS DOUBLE)) AS INTEGER) AS female_population,
       TRY_CAST(trunc(TRY_CAST(c.total_population AS DOUBLE)) AS INTEGER) AS total_population,
       TRY_CAST(trunc(TRY_CAST(c.number_of_veterans AS DOUBLE)) AS INTEGER) AS number_of_veterans,
       TRY_CAST(trunc(TRY_CAST(c.foreign_born AS DOUBLE)) AS INTEGER) AS foreign_born,
       TRY_CAST(c.average_household_size AS DOUBLE) AS average_household_size, c.state_code,
       r.american_indian_and_alaska_native, r.asian, r.black_or_african_american, r.hispanic_or_latino, r.white
FROM complete_cities c LEFT JOIN race_by_city_state r USING (city, state)
