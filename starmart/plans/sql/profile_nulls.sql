SELECT 'song_files' AS table_name, 'song_id' AS column_name, 'string' AS data_type, count("song_id") AS non_null, count("song_id") < count(*) AS has_missing FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'num_songs' AS column_name, 'int' AS data_type, count("num_songs") AS non_null, count("num_songs") < count(*) AS has_missing FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'artist_id' AS column_name, 'string' AS data_type, count("artist_id") AS non_null, count("artist_id") < count(*) AS has_missing FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'artist_latitude' AS column_name, 'double' AS data_type, count("artist_latitude") AS non_null, count("artist_latitude") < count(*) AS has_missing FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'artist_longitude' AS column_name, 'double' AS data_type, count("artist_longitude") AS non_null, count("artist_longitude") < count(*) AS has_missing FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'artist_location' AS column_name, 'string' AS data_type, count("artist_location") AS non_null, count("artist_location") < count(*) AS has_missing FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'artist_name' AS column_name, 'string' AS data_type, count("artist_name") AS non_null, count("artist_name") < count(*) AS has_missing FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'title' AS column_name, 'string' AS data_type, count("title") AS non_null, count("title") < count(*) AS has_missing FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'duration' AS column_name, 'double' AS data_type, count("duration") AS non_null, count("duration") < count(*) AS has_missing FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'year' AS column_name, 'int' AS data_type, count("year") AS non_null, count("year") < count(*) AS has_missing FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'file_name' AS column_name, 'string' AS data_type, count("file_name") AS non_null, count("file_name") < count(*) AS has_missing FROM song_files
UNION ALL
SELECT 'listen_log' AS table_name, 'artist' AS column_name, 'string' AS data_type, count("artist") AS non_null, count("artist") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'auth' AS column_name, 'string' AS data_type, count("auth") AS non_null, count("auth") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'firstName' AS column_name, 'string' AS data_type, count("firstName") AS non_null, count("firstName") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'gender' AS column_name, 'string' AS data_type, count("gender") AS non_null, count("gender") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'itemInSession' AS column_name, 'int' AS data_type, count("itemInSession") AS non_null, count("itemInSession") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'lastName' AS column_name, 'string' AS data_type, count("lastName") AS non_null, count("lastName") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'length' AS column_name, 'double' AS data_type, count("length") AS non_null, count("length") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'level' AS column_name, 'string' AS data_type, count("level") AS non_null, count("level") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'location' AS column_name, 'string' AS data_type, count("location") AS non_null, count("location") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'method' AS column_name, 'string' AS data_type, count("method") AS non_null, count("method") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'page' AS column_name, 'string' AS data_type, count("page") AS non_null, count("page") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'registration' AS column_name, 'double' AS data_type, count("registration") AS non_null, count("registration") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'sessionId' AS column_name, 'bigint' AS data_type, count("sessionId") AS non_null, count("sessionId") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'song' AS column_name, 'string' AS data_type, count("song") AS non_null, count("song") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'status' AS column_name, 'int' AS data_type, count("status") AS non_null, count("status") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'ts' AS column_name, 'bigint' AS data_type, count("ts") AS non_null, count("ts") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'userAgent' AS column_name, 'string' AS data_type, count("userAgent") AS non_null, count("userAgent") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'userId' AS column_name, 'string' AS data_type, count("userId") AS non_null, count("userId") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'log_file' AS column_name, 'string' AS data_type, count("log_file") AS non_null, count("log_file") < count(*) AS has_missing FROM listen_log
UNION ALL
SELECT 'arrivals' AS table_name, 'cicid' AS column_name, 'double' AS data_type, count("cicid") AS non_null, count("cicid") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94yr' AS column_name, 'double' AS data_type, count("i94yr") AS non_null, count("i94yr") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94mon' AS column_name, 'double' AS data_type, count("i94mon") AS non_null, count("i94mon") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94cit' AS column_name, 'double' AS data_type, count("i94cit") AS non_null, count("i94cit") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94res' AS column_name, 'double' AS data_type, count("i94res") AS non_null, count("i94res") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94port' AS column_name, 'string' AS data_type, count("i94port") AS non_null, count("i94port") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'arrdate' AS column_name, 'double' AS data_type, count("arrdate") AS non_null, count("arrdate") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94mode' AS column_name, 'double' AS data_type, count("i94mode") AS non_null, count("i94mode") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94addr' AS column_name, 'string' AS data_type, count("i94addr") AS non_null, count("i94addr") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'depdate' AS column_name, 'double' AS data_type, count("depdate") AS non_null, count("depdate") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94bir' AS column_name, 'double' AS data_type, count("i94bir") AS non_null, count("i94bir") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94visa' AS column_name, 'double' AS data_type, count("i94visa") AS non_null, count("i94visa") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'count' AS column_name, 'double' AS data_type, count("count") AS non_null, count("count") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'dtadfile' AS column_name, 'string' AS data_type, count("dtadfile") AS non_null, count("dtadfile") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'visapost' AS column_name, 'string' AS data_type, count("visapost") AS non_null, count("visapost") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'occup' AS column_name, 'string' AS data_type, count("occup") AS non_null, count("occup") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepa' AS column_name, 'string' AS data_type, count("entdepa") AS non_null, count("entdepa") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepd' AS column_name, 'string' AS data_type, count("entdepd") AS non_null, count("entdepd") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepu' AS column_name, 'string' AS data_type, count("entdepu") AS non_null, count("entdepu") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'matflag' AS column_name, 'string' AS data_type, count("matflag") AS non_null, count("matflag") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'biryear' AS column_name, 'double' AS data_type, count("biryear") AS non_null, count("biryear") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'dtaddto' AS column_name, 'string' AS data_type, count("dtaddto") AS non_null, count("dtaddto") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'gender' AS column_name, 'string' AS data_type, count("gender") AS non_null, count("gender") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'insnum' AS column_name, 'string' AS data_type, count("insnum") AS non_null, count("insnum") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'airline' AS column_name, 'string' AS data_type, count("airline") AS non_null, count("airline") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'admnum' AS column_name, 'double' AS data_type, count("admnum") AS non_null, count("admnum") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'fltno' AS column_name, 'string' AS data_type, count("fltno") AS non_null, count("fltno") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'visatype' AS column_name, 'string' AS data_type, count("visatype") AS non_null, count("visatype") < count(*) AS has_missing FROM arrivals
UNION ALL
SELECT 'airport_codes' AS table_name, 'ident' AS column_name, 'string' AS data_type, count("ident") AS non_null, count("ident") < count(*) AS has_missing FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'type' AS column_name, 'string' AS data_type, count("type") AS non_null, count("type") < count(*) AS has_missing FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'name' AS column_name, 'string' AS data_type, count("name") AS non_null, count("name") < count(*) AS has_missing FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'elevation_ft' AS column_name, 'string' AS data_type, count("elevation_ft") AS non_null, count("elevation_ft") < count(*) AS has_missing FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'continent' AS column_name, 'string' AS data_type, count("continent") AS non_null, count("continent") < count(*) AS has_missing FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iso_country' AS column_name, 'string' AS data_type, count("iso_country") AS non_null, count("iso_country") < count(*) AS has_missing FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iso_region' AS column_name, 'string' AS data_type, count("iso_region") AS non_null, count("iso_region") < count(*) AS has_missing FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'municipality' AS column_name, 'string' AS data_type, count("municipality") AS non_null, count("municipality") < count(*) AS has_missing FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'gps_code' AS column_name, 'string' AS data_type, count("gps_code") AS non_null, count("gps_code") < count(*) AS has_missing FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iata_code' AS column_name, 'string' AS data_type, count("iata_code") AS non_null, count("iata_code") < count(*) AS has_missing FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'local_code' AS column_name, 'string' AS data_type, count("local_code") AS non_null, count("local_code") < count(*) AS has_missing FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'coordinates' AS column_name, 'string' AS data_type, count("coordinates") AS non_null, count("coordinates") < count(*) AS has_missing FROM airport_codes
UNION ALL
SELECT 'city_demographics' AS table_name, 'city' AS column_name, 'string' AS data_type, count("city") AS non_null, count("city") < count(*) AS has_missing FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'state' AS column_name, 'string' AS data_type, count("state") AS non_null, count("state") < count(*) AS has_missing FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'median_age' AS column_name, 'string' AS data_type, count("median_age") AS non_null, count("median_age") < count(*) AS has_missing FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'male_population' AS column_name, 'string' AS data_type, count("male_population") AS non_null, count("male_population") < count(*) AS has_missing FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'female_population' AS column_name, 'string' AS data_type, count("female_population") AS non_null, count("female_population") < count(*) AS has_missing FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'total_population' AS column_name, 'string' AS data_type, count("total_population") AS non_null, count("total_population") < count(*) AS has_missing FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'number_of_veterans' AS column_name, 'string' AS data_type, count("number_of_veterans") AS non_null, count("number_of_veterans") < count(*) AS has_missing FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'foreign_born' AS column_name, 'string' AS data_type, count("foreign_born") AS non_null, count("foreign_born") < count(*) AS has_missing FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'average_household_size' AS column_name, 'string' AS data_type, count("average_household_size") AS non_null, count("average_household_size") < count(*) AS has_missing FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'state_code' AS column_name, 'string' AS data_type, count("state_code") AS non_null, count("state_code") < count(*) AS has_missing FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'race' AS column_name, 'string' AS data_type, count("race") AS non_null, count("race") < count(*) AS has_missing FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'count' AS column_name, 'string' AS data_type, count("count") AS non_null, count("count") < count(*) AS has_missing FROM city_demographics
UNION ALL
SELECT 'state_temperature' AS table_name, 'dt' AS column_name, 'string' AS data_type, count("dt") AS non_null, count("dt") < count(*) AS has_missing FROM state_temperature
UNION ALL
SELECT 'state_temperature' AS table_name, 'AverageTemperature' AS column_name, 'string' AS data_type, count("AverageTemperature") AS non_null, count("AverageTemperature") < count(*) AS has_missing FROM state_temperature
UNION ALL
SELECT 'state_temperature' AS table_name, 'AverageTemperatureUncertainty' AS column_name, 'string' AS data_type, count("AverageTemperatureUncertainty") AS non_null, count("AverageTemperatureUncertainty") < count(*) AS has_missing FROM state_temperature
UNION ALL
SELECT 'state_temperature' AS table_name, 'State' AS column_name, 'string' AS data_type, count("State") AS non_null, count("State") < count(*) AS has_missing FROM state_temperature
UNION ALL
SELECT 'state_temperature' AS table_name, 'Country' AS column_name, 'string' AS data_type, count("Country") AS non_null, count("Country") < count(*) AS has_missing FROM state_temperature
