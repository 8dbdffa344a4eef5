SELECT CAST(dt AS DATE) AS dt,
       round_even(TRY_CAST(AverageTemperature AS DOUBLE), 1) AS AverageTemperature,
       round_even(TRY_CAST(AverageTemperatureUncertainty AS DOUBLE), 1) AS AverageTemperatureUncertainty,
       State
FROM state_temperature
WHERE Country = 'United States' AND dt >= '2003-01-01'
  AND dt IS NOT NULL AND AverageTemperature IS NOT NULL AND AverageTemperatureUncertainty IS NOT NULL
  AND State IS NOT NULL
