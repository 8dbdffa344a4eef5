SELECT 'airport_codes' AS table_name, 'ident' AS column_name, count("ident") AS count,
       count(DISTINCT "ident") AS unique, (SELECT "ident" FROM airport_codes WHERE "ident" IS NOT NULL GROUP BY "ident" ORDER BY count(*) DESC, "ident" LIMIT 1) AS top,
       (SELECT count(*) FROM airport_codes WHERE "ident" IS NOT NULL GROUP BY "ident" ORDER BY count(*) DESC, "ident" LIMIT 1) AS freq
FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'type' AS column_name, count("type") AS count,
       count(DISTINCT "type") AS unique, (SELECT "type" FROM airport_codes WHERE "type" IS NOT NULL GROUP BY "type" ORDER BY count(*) DESC, "type" LIMIT 1) AS top,
       (SELECT count(*) FROM airport_codes WHERE "type" IS NOT NULL GROUP BY "type" ORDER BY count(*) DESC, "type" LIMIT 1) AS freq
FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'name' AS column_name, count("name") AS count,
       count(DISTINCT "name") AS unique, (SELECT "name" FROM airport_codes WHERE "name" IS NOT NULL GROUP BY "name" ORDER BY count(*) DESC, "name" LIMIT 1) AS top,
       (SELECT count(*) FROM airport_codes WHERE "name" IS NOT NULL GROUP BY "name" ORDER BY count(*) DESC, "name" LIMIT 1) AS freq
FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'elevation_ft' AS column_name, count("elevation_ft") AS count,
       count(DISTINCT "elevation_ft") AS unique, (SELECT "elevation_ft" FROM airport_codes WHERE "elevation_ft" IS NOT NULL GROUP BY "elevation_ft" ORDER BY count(*) DESC, "elevation_ft" LIMIT 1) AS top,
       (SELECT count(*) FROM airport_codes WHERE "elevation_ft" IS NOT NULL GROUP BY "elevation_ft" ORDER BY count(*) DESC, "elevation_ft" LIMIT 1) AS freq
FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'continent' AS column_name, count("continent") AS count,
       count(DISTINCT "continent") AS unique, (SELECT "continent" FROM airport_codes WHERE "continent" IS NOT NULL GROUP BY "continent" ORDER BY count(*) DESC, "continent" LIMIT 1) AS top,
       (SELECT count(*) FROM airport_codes WHERE "continent" IS NOT NULL GROUP BY "continent" ORDER BY count(*) DESC, "continent" LIMIT 1) AS freq
FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iso_country' AS column_name, count("iso_country") AS count,
       count(DISTINCT "iso_country") AS unique, (SELECT "iso_country" FROM airport_codes WHERE "iso_country" IS NOT NULL GROUP BY "iso_country" ORDER BY count(*) DESC, "iso_country" LIMIT 1) AS top,
       (SELECT count(*) FROM airport_codes WHERE "iso_country" IS NOT NULL GROUP BY "iso_country" ORDER BY count(*) DESC, "iso_country" LIMIT 1) AS freq
FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iso_region' AS column_name, count("iso_region") AS count,
       count(DISTINCT "iso_region") AS unique, (SELECT "iso_region" FROM airport_codes WHERE "iso_region" IS NOT NULL GROUP BY "iso_region" ORDER BY count(*) DESC, "iso_region" LIMIT 1) AS top,
       (SELECT count(*) FROM airport_codes WHERE "iso_region" IS NOT NULL GROUP BY "iso_region" ORDER BY count(*) DESC, "iso_region" LIMIT 1) AS freq
FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'municipality' AS column_name, count("municipality") AS count,
       count(DISTINCT "municipality") AS unique, (SELECT "municipality" FROM airport_codes WHERE "municipality" IS NOT NULL GROUP BY "municipality" ORDER BY count(*) DESC, "municipality" LIMIT 1) AS top,
       (SELECT count(*) FROM airport_codes WHERE "municipality" IS NOT NULL GROUP BY "municipality" ORDER BY count(*) DESC, "municipality" LIMIT 1) AS freq
FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'gps_code' AS column_name, count("gps_code") AS count,
       count(DISTINCT "gps_code") AS unique, (SELECT "gps_code" FROM airport_codes WHERE "gps_code" IS NOT NULL GROUP BY "gps_code" ORDER BY count(*) DESC, "gps_code" LIMIT 1) AS top,
       (SELECT count(*) FROM airport_codes WHERE "gps_code" IS NOT NULL GROUP BY "gps_code" ORDER BY count(*) DESC, "gps_code" LIMIT 1) AS freq
FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iata_code' AS column_name, count("iata_code") AS count,
       count(DISTINCT "iata_code") AS unique, (SELECT "iata_code" FROM airport_codes WHERE "iata_code" IS NOT NULL GROUP BY "iata_code" ORDER BY count(*) DESC, "iata_code" LIMIT 1) AS top,
       (SELECT count(*) FROM airport_codes WHERE "iata_code" IS NOT NULL GROUP BY "iata_code" ORDER BY count(*) DESC, "iata_code" LIMIT 1) AS freq
FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'local_code' AS column_name, count("local_code") AS count,
       count(DISTINCT "local_code") AS unique, (SELECT "local_code" FROM airport_codes WHERE "local_code" IS NOT NULL GROUP BY "local_code" ORDER BY count(*) DESC, "local_code" LIMIT 1) AS top,
       (SELECT count(*) FROM airport_codes WHERE "local_code" IS NOT NULL GROUP BY "local_code" ORDER BY count(*) DESC, "local_code" LIMIT 1) AS freq
FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'coordinates' AS column_name, count("coordinates") AS count,
       count(DISTINCT "coordinates") AS unique, (SELECT "coordinates" FROM airport_codes WHERE "coordinates" IS NOT NULL GROUP BY "coordinates" ORDER BY count(*) DESC, "coordinates" LIMIT 1) AS top,
       (SELECT count(*) FROM airport_codes WHERE "coordinates" IS NOT NULL GROUP BY "coordinates" ORDER BY count(*) DESC, "coordinates" LIMIT 1) AS freq
FROM airport_codes
UNION ALL
SELECT 'city_demographics' AS table_name, 'city' AS column_name, count("city") AS count,
       count(DISTINCT "city") AS unique, (SELECT "city" FROM city_demographics WHERE "city" IS NOT NULL GROUP BY "city" ORDER BY count(*) DESC, "city" LIMIT 1) AS top,
       (SELECT count(*) FROM city_demographics WHERE "city" IS NOT NULL GROUP BY "city" ORDER BY count(*) DESC, "city" LIMIT 1) AS freq
FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'state' AS column_name, count("state") AS count,
       count(DISTINCT "state") AS unique, (SELECT "state" FROM city_demographics WHERE "state" IS NOT NULL GROUP BY "state" ORDER BY count(*) DESC, "state" LIMIT 1) AS top,
       (SELECT count(*) FROM city_demographics WHERE "state" IS NOT NULL GROUP BY "state" ORDER BY count(*) DESC, "state" LIMIT 1) AS freq
FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'median_age' AS column_name, count("median_age") AS count,
       count(DISTINCT "median_age") AS unique, (SELECT "median_age" FROM city_demographics WHERE "median_age" IS NOT NULL GROUP BY "median_age" ORDER BY count(*) DESC, "median_age" LIMIT 1) AS top,
       (SELECT count(*) FROM city_demographics WHERE "median_age" IS NOT NULL GROUP BY "median_age" ORDER BY count(*) DESC, "median_age" LIMIT 1) AS freq
FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'male_population' AS column_name, count("male_population") AS count,
       count(DISTINCT "male_population") AS unique, (SELECT "male_population" FROM city_demographics WHERE "male_population" IS NOT NULL GROUP BY "male_population" ORDER BY count(*) DESC, "male_population" LIMIT 1) AS top,
       (SELECT count(*) FROM city_demographics WHERE "male_population" IS NOT NULL GROUP BY "male_population" ORDER BY count(*) DESC, "male_population" LIMIT 1) AS freq
FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'female_population' AS column_name, count("female_population") AS count,
       count(DISTINCT "female_population") AS unique, (SELECT "female_population" FROM city_demographics WHERE "female_population" IS NOT NULL GROUP BY "female_population" ORDER BY count(*) DESC, "female_population" LIMIT 1) AS top,
       (SELECT count(*) FROM city_demographics WHERE "female_population" IS NOT NULL GROUP BY "female_population" ORDER BY count(*) DESC, "female_population" LIMIT 1) AS freq
FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'total_population' AS column_name, count("total_population") AS count,
       count(DISTINCT "total_population") AS unique, (SELECT "total_population" FROM city_demographics WHERE "total_population" IS NOT NULL GROUP BY "total_population" ORDER BY count(*) DESC, "total_population" LIMIT 1) AS top,
       (SELECT count(*) FROM city_demographics WHERE "total_population" IS NOT NULL GROUP BY "total_population" ORDER BY count(*) DESC, "total_population" LIMIT 1) AS freq
FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'number_of_veterans' AS column_name, count("number_of_veterans") AS count,
       count(DISTINCT "number_of_veterans") AS unique, (SELECT "number_of_veterans" FROM city_demographics WHERE "number_of_veterans" IS NOT NULL GROUP BY "number_of_veterans" ORDER BY count(*) DESC, "number_of_veterans" LIMIT 1) AS top,
       (SELECT count(*) FROM city_demographics WHERE "number_of_veterans" IS NOT NULL GROUP BY "number_of_veterans" ORDER BY count(*) DESC, "number_of_veterans" LIMIT 1) AS freq
FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'foreign_born' AS column_name, count("foreign_born") AS count,
       count(DISTINCT "foreign_born") AS unique, (SELECT "foreign_born" FROM city_demographics WHERE "foreign_born" IS NOT NULL GROUP BY "foreign_born" ORDER BY count(*) DESC, "foreign_born" LIMIT 1) AS top,
       (SELECT count(*) FROM city_demographics WHERE "foreign_born" IS NOT NULL GROUP BY "foreign_born" ORDER BY count(*) DESC, "foreign_born" LIMIT 1) AS freq
FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'average_household_size' AS column_name, count("average_household_size") AS count,
       count(DISTINCT "average_household_size") AS unique, (SELECT "average_household_size" FROM city_demographics WHERE "average_household_size" IS NOT NULL GROUP BY "average_household_size" ORDER BY count(*) DESC, "average_household_size" LIMIT 1) AS top,
       (SELECT count(*) FROM city_demographics WHERE "average_household_size" IS NOT NULL GROUP BY "average_household_size" ORDER BY count(*) DESC, "average_household_size" LIMIT 1) AS freq
FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'state_code' AS column_name, count("state_code") AS count,
       count(DISTINCT "state_code") AS unique, (SELECT "state_code" FROM city_demographics WHERE "state_code" IS NOT NULL GROUP BY "state_code" ORDER BY count(*) DESC, "state_code" LIMIT 1) AS top,
       (SELECT count(*) FROM city_demographics WHERE "state_code" IS NOT NULL GROUP BY "state_code" ORDER BY count(*) DESC, "state_code" LIMIT 1) AS freq
FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'race' AS column_name, count("race") AS count,
       count(DISTINCT "race") AS unique, (SELECT "race" FROM city_demographics WHERE "race" IS NOT NULL GROUP BY "race" ORDER BY count(*) DESC, "race" LIMIT 1) AS top,
       (SELECT count(*) FROM city_demographics WHERE "race" IS NOT NULL GROUP BY "race" ORDER BY count(*) DESC, "race" LIMIT 1) AS freq
FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'count' AS column_name, count("count") AS count,
       count(DISTINCT "count") AS unique, (SELECT "count" FROM city_demographics WHERE "count" IS NOT NULL GROUP BY "count" ORDER BY count(*) DESC, "count" LIMIT 1) AS top,
       (SELECT count(*) FROM city_demographics WHERE "count" IS NOT NULL GROUP BY "count" ORDER BY count(*) DESC, "count" LIMIT 1) AS freq
FROM city_demographics
UNION ALL
SELECT 'state_temperature' AS table_name, 'dt' AS column_name, count("dt") AS count,
       count(DISTINCT "dt") AS unique, (SELECT "dt" FROM state_temperature WHERE "dt" IS NOT NULL GROUP BY "dt" ORDER BY count(*) DESC, "dt" LIMIT 1) AS top,
       (SELECT count(*) FROM state_temperature WHERE "dt" IS NOT NULL GROUP BY "dt" ORDER BY count(*) DESC, "dt" LIMIT 1) AS freq
FROM state_temperature
UNION ALL
SELECT 'state_temperature' AS table_name, 'AverageTemperature' AS column_name, count("AverageTemperature") AS count,
       count(DISTINCT "AverageTemperature") AS unique, (SELECT "AverageTemperature" FROM state_temperature WHERE "AverageTemperature" IS NOT NULL GROUP BY "AverageTemperature" ORDER BY count(*) DESC, "AverageTemperature" LIMIT 1) AS top,
       (SELECT count(*) FROM state_temperature WHERE "AverageTemperature" IS NOT NULL GROUP BY "AverageTemperature" ORDER BY count(*) DESC, "AverageTemperature" LIMIT 1) AS freq
FROM state_temperature
UNION ALL
SELECT 'state_temperature' AS table_name, 'AverageTemperatureUncertainty' AS column_name, count("AverageTemperatureUncertainty") AS count,
       count(DISTINCT "AverageTemperatureUncertainty") AS unique, (SELECT "AverageTemperatureUncertainty" FROM state_temperature WHERE "AverageTemperatureUncertainty" IS NOT NULL GROUP BY "AverageTemperatureUncertainty" ORDER BY count(*) DESC, "AverageTemperatureUncertainty" LIMIT 1) AS top,
       (SELECT count(*) FROM state_temperature WHERE "AverageTemperatureUncertainty" IS NOT NULL GROUP BY "AverageTemperatureUncertainty" ORDER BY count(*) DESC, "AverageTemperatureUncertainty" LIMIT 1) AS freq
FROM state_temperature
UNION ALL
SELECT 'state_temperature' AS table_name, 'State' AS column_name, count("State") AS count,
       count(DISTINCT "State") AS unique, (SELECT "State" FROM state_temperature WHERE "State" IS NOT NULL GROUP BY "State" ORDER BY count(*) DESC, "State" LIMIT 1) AS top,
       (SELECT count(*) FROM state_temperature WHERE "State" IS NOT NULL GROUP BY "State" ORDER BY count(*) DESC, "State" LIMIT 1) AS freq
FROM state_temperature
UNION ALL
SELECT 'state_temperature' AS table_name, 'Country' AS column_name, count("Country") AS count,
       count(DISTINCT "Country") AS unique, (SELECT "Country" FROM state_temperature WHERE "Country" IS NOT NULL GROUP BY "Country" ORDER BY count(*) DESC, "Country" LIMIT 1) AS top,
       (SELECT count(*) FROM state_temperature WHERE "Country" IS NOT NULL GROUP BY "Country" ORDER BY count(*) DESC, "Country" LIMIT 1) AS freq
FROM state_temperature
