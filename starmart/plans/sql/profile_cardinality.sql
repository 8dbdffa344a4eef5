SELECT 'song_files' AS table_name, 'song_id' AS column_name, count(DISTINCT "song_id") AS distinct_values FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'num_songs' AS column_name, count(DISTINCT "num_songs") AS distinct_values FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'artist_id' AS column_name, count(DISTINCT "artist_id") AS distinct_values FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'artist_latitude' AS column_name, count(DISTINCT "artist_latitude") AS distinct_values FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'artist_longitude' AS column_name, count(DISTINCT "artist_longitude") AS distinct_values FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'artist_location' AS column_name, count(DISTINCT "artist_location") AS distinct_values FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'artist_name' AS column_name, count(DISTINCT "artist_name") AS distinct_values FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'title' AS column_name, count(DISTINCT "title") AS distinct_values FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'duration' AS column_name, count(DISTINCT "duration") AS distinct_values FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'year' AS column_name, count(DISTINCT "year") AS distinct_values FROM song_files
UNION ALL
SELECT 'song_files' AS table_name, 'file_name' AS column_name, count(DISTINCT "file_name") AS distinct_values FROM song_files
UNION ALL
SELECT 'listen_log' AS table_name, 'artist' AS column_name, count(DISTINCT "artist") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'auth' AS column_name, count(DISTINCT "auth") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'firstName' AS column_name, count(DISTINCT "firstName") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'gender' AS column_name, count(DISTINCT "gender") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'itemInSession' AS column_name, count(DISTINCT "itemInSession") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'lastName' AS column_name, count(DISTINCT "lastName") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'length' AS column_name, count(DISTINCT "length") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'level' AS column_name, count(DISTINCT "level") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'location' AS column_name, count(DISTINCT "location") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'method' AS column_name, count(DISTINCT "method") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'page' AS column_name, count(DISTINCT "page") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'registration' AS column_name, count(DISTINCT "registration") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'sessionId' AS column_name, count(DISTINCT "sessionId") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'song' AS column_name, count(DISTINCT "song") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'status' AS column_name, count(DISTINCT "status") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'ts' AS column_name, count(DISTINCT "ts") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'userAgent' AS column_name, count(DISTINCT "userAgent") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'userId' AS column_name, count(DISTINCT "userId") AS distinct_values FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'log_file' AS column_name, count(DISTINCT "log_file") AS distinct_values FROM listen_log
UNION ALL
SELECT 'arrivals' AS table_name, 'cicid' AS column_name, count(DISTINCT "cicid") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94yr' AS column_name, count(DISTINCT "i94yr") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94mon' AS column_name, count(DISTINCT "i94mon") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94cit' AS column_name, count(DISTINCT "i94cit") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94res' AS column_name, count(DISTINCT "i94res") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94port' AS column_name, count(DISTINCT "i94port") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'arrdate' AS column_name, count(DISTINCT "arrdate") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94mode' AS column_name, count(DISTINCT "i94mode") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94addr' AS column_name, count(DISTINCT "i94addr") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'depdate' AS column_name, count(DISTINCT "depdate") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94bir' AS column_name, count(DISTINCT "i94bir") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94visa' AS column_name, count(DISTINCT "i94visa") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'count' AS column_name, count(DISTINCT "count") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'dtadfile' AS column_name, count(DISTINCT "dtadfile") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'visapost' AS column_name, count(DISTINCT "visapost") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'occup' AS column_name, count(DISTINCT "occup") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepa' AS column_name, count(DISTINCT "entdepa") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepd' AS column_name, count(DISTINCT "entdepd") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepu' AS column_name, count(DISTINCT "entdepu") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'matflag' AS column_name, count(DISTINCT "matflag") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'biryear' AS column_name, count(DISTINCT "biryear") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'dtaddto' AS column_name, count(DISTINCT "dtaddto") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'gender' AS column_name, count(DISTINCT "gender") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'insnum' AS column_name, count(DISTINCT "insnum") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'airline' AS column_name, count(DISTINCT "airline") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'admnum' AS column_name, count(DISTINCT "admnum") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'fltno' AS column_name, count(DISTINCT "fltno") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'visatype' AS column_name, count(DISTINCT "visatype") AS distinct_values FROM arrivals
UNION ALL
SELECT 'airport_codes' AS table_name, 'ident' AS column_name, count(DISTINCT "ident") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'type' AS column_name, count(DISTINCT "type") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'name' AS column_name, count(DISTINCT "name") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'elevation_ft' AS column_name, count(DISTINCT "elevation_ft") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'continent' AS column_name, count(DISTINCT "continent") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iso_country' AS column_name, count(DISTINCT "iso_country") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iso_region' AS column_name, count(DISTINCT "iso_region") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'municipality' AS column_name, count(DISTINCT "municipality") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'gps_code' AS column_name, count(DISTINCT "gps_code") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iata_code' AS column_name, count(DISTINCT "iata_code") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'local_code' AS column_name, count(DISTINCT "local_code") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'coordinates' AS column_name, count(DISTINCT "coordinates") AS distinct_values FROM airport_codes
UNION ALL
SELECT 'city_demographics' AS table_name, 'city' AS column_name, count(DISTINCT "city") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'state' AS column_name, count(DISTINCT "state") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'median_age' AS column_name, count(DISTINCT "median_age") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'male_population' AS column_name, count(DISTINCT "male_population") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'female_population' AS column_name, count(DISTINCT "female_population") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'total_population' AS column_name, count(DISTINCT "total_population") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'number_of_veterans' AS column_name, count(DISTINCT "number_of_veterans") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'foreign_born' AS column_name, count(DISTINCT "foreign_born") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'average_household_size' AS column_name, count(DISTINCT "average_household_size") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'state_code' AS column_name, count(DISTINCT "state_code") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'race' AS column_name, count(DISTINCT "race") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'count' AS column_name, count(DISTINCT "count") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'state_temperature' AS table_name, 'dt' AS column_name, count(DISTINCT "dt") AS distinct_values FROM state_temperature
UNION ALL
SELECT 'state_temperature' AS table_name, 'AverageTemperature' AS column_name, count(DISTINCT "AverageTemperature") AS distinct_values FROM state_temperature
UNION ALL
SELECT 'state_temperature' AS table_name, 'AverageTemperatureUncertainty' AS column_name, count(DISTINCT "AverageTemperatureUncertainty") AS distinct_values FROM state_temperature
UNION ALL
SELECT 'state_temperature' AS table_name, 'State' AS column_name, count(DISTINCT "State") AS distinct_values FROM state_temperature
UNION ALL
SELECT 'state_temperature' AS table_name, 'Country' AS column_name, count(DISTINCT "Country") AS distinct_values FROM state_temperature
