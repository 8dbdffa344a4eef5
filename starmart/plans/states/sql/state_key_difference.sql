-- with: clean_airports, complete_cities, race_by_city, clean_cities
SELECT code, coalesce(in_cities, false) AS in_cities, coalesce(in_airports, false) AS in_airports,
       coalesce(in_arrivals, false) AS in_arrivals
FROM (SELECT DISTINCT state_code AS code, true AS in_cities FROM clean_cities WHERE state_code IS NOT NULL) c
FULL JOIN (SELECT DISTINCT region AS code, true AS in_airports FROM clean_airports WHERE region IS NOT NULL) a
  USING (code)
FULL JOIN (SELECT DISTINCT i94addr AS code, true AS in_arrivals FROM arrivals WHERE i94addr IS NOT NULL) r
  USING (code)
WHERE NOT (coalesce(in_cities, false) AND coalesce(in_airports, false) AND coalesce(in_arrivals, false))
