SELECT * FROM (
  SELECT ident, type, name, TRY_CAST(elevation_ft AS DOUBLE) AS elevation_ft,
         CASE WHEN strpos(iso_region, '-') > 0 THEN substr(iso_region, strpos(iso_region, '-') + 1) END AS region,
         round_even(TRY_CAST(trim(CASE WHEN strpos(coordinates, ',') > 0
                                       THEN substr(coordinates, 1, strpos(coordinates, ',') - 1)
                                       ELSE coordinates END) AS DOUBLE), 4) AS longitude,
         round_even(TRY_CAST(trim(CASE WHEN strpos(coordinates, ',') > 0
                                       THEN substr(coordinates, strpos(coordinates, ',') + 1) END) AS DOUBLE), 4)
           AS latitude
  FROM airport_codes
  WHERE iso_country = 'US' AND type <> 'closed' AND contains(type, 'airport'))
WHERE ident IS NOT NULL AND type IS NOT NULL AND name IS NOT NULL AND elevation_ft IS NOT NULL
  AND region IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
