-- with: clean_airports
SELECT * FROM clean_airports
