SELECT state_code,
       CAST(round(avg(CAST(median_age AS DECIMAL(38,10))), 1) AS DOUBLE) AS median_age,
       CAST(sum(male_population) AS BIGINT) AS male_population,
       CAST(sum(female_population) AS BIGINT) AS female_population,
       CAST(sum(total_population) AS BIGINT) AS total_population,
       CAST(sum(number_of_veterans) AS BIGINT) AS number_of_veterans,
       CAST(sum(foreign_born) AS BIGINT) AS foreign_born,
       CAST(round(avg(CAST(average_household_size AS DECIMAL(38,10))), 1) AS DOUBLE) AS average_household_size,
       CAST(round(sum(CAST(american_indian_and_alaska_native AS DECIMAL(38,10))), 1) AS DOUBLE)
         AS american_indian_and_alaska_native,
       CAST(round(sum(CAST(asian AS DECIMAL(38,10))), 1) AS DOUBLE) AS asian,
       CAST(round(sum(CAST(black_or_african_american AS DECIMAL(38,10))), 1) AS DOUBLE) AS black_or_african_american,
       CAST(round(sum(CAST(hispanic_or_latino AS DECIMAL(38,10))), 1) AS DOUBLE) AS hispanic_or_latino,
       CAST(round(sum(CAST(white AS DECIMAL(38,10))), 1) AS DOUBLE) AS white
FROM clean_cities
WHERE state_code IN (SELECT region FROM clean_airports) AND state_code IN (SELECT i94addr FROM arrivals_cloud)
GROUP BY state_code
