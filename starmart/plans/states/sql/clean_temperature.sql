-- with: clean_temperature
SELECT * FROM clean_temperature
