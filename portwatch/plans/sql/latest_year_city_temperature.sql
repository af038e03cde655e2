WITH home AS (
  SELECT City, year(try_strptime(dt, '%Y-%m-%d')) AS y, TRY_CAST(AverageTemperature AS DOUBLE) AS t
  FROM temperatures
  WHERE Country = 'United States' AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL
)
SELECT City AS t_city, CAST(y AS INTEGER) AS year, avg(t) * 1.8 + 32 AS avg_temperature
FROM home
WHERE y = (SELECT max(y) FROM home)
GROUP BY City, y
