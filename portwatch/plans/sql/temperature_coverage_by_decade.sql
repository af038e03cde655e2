SELECT Country, CAST(floor(year(try_strptime(dt, '%Y-%m-%d')) / 10) * 10 AS INTEGER) AS decade,
       count(*) AS rows, count(TRY_CAST(AverageTemperature AS DOUBLE)) AS readings,
       count(TRY_CAST(AverageTemperature AS DOUBLE)) / count(*) AS coverage,
       count(DISTINCT City) AS cities
FROM temperatures
WHERE try_strptime(dt, '%Y-%m-%d') IS NOT NULL
GROUP BY ALL
