SELECT dt, City, Country, AverageTemperature,
       CASE WHEN try_strptime(dt, '%Y-%m-%d') IS NULL THEN 'bad_date' ELSE 'bad_temperature' END AS reason
FROM temperatures
WHERE try_strptime(dt, '%Y-%m-%d') IS NULL
   OR (AverageTemperature IS NOT NULL AND TRY_CAST(AverageTemperature AS DOUBLE) IS NULL)
