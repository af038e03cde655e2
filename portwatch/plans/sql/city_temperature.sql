-- Mean 2013 temperature in Fahrenheit per home-country city name.
SELECT City AS t_city,
       avg(TRY_CAST(AverageTemperature AS DOUBLE)) * 1.8 + 32 AS avg_temperature
FROM temperatures
WHERE Country = 'United States'
  AND year(try_strptime(dt, '%Y-%m-%d')) = 2013
GROUP BY City
