SELECT City, Country, CAST(year(try_strptime(dt, '%Y-%m-%d')) AS INTEGER) AS year,
       count(TRY_CAST(AverageTemperature AS DOUBLE)) AS readings,
       avg(TRY_CAST(AverageTemperature AS DOUBLE)) AS mean_c
FROM temperatures
WHERE try_strptime(dt, '%Y-%m-%d') IS NOT NULL
GROUP BY ALL
