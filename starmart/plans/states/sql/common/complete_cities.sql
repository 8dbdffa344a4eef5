SELECT * FROM city_demographics
WHERE city IS NOT NULL AND state IS NOT NULL AND median_age IS NOT NULL AND male_population IS NOT NULL
  AND female_population IS NOT NULL AND total_population IS NOT NULL AND number_of_veterans IS NOT NULL
  AND foreign_born IS NOT NULL AND average_household_size IS NOT NULL AND state_code IS NOT NULL
  AND race IS NOT NULL AND count IS NOT NULL
