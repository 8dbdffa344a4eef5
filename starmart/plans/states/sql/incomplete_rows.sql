SELECT * FROM city_demographics
WHERE city IS NULL OR state IS NULL OR median_age IS NULL OR male_population IS NULL OR female_population IS NULL
   OR total_population IS NULL OR number_of_veterans IS NULL OR foreign_born IS NULL
   OR average_household_size IS NULL OR state_code IS NULL OR race IS NULL OR count IS NULL
