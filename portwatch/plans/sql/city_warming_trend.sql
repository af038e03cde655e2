WITH y AS (
  SELECT City, year(try_strptime(dt, '%Y-%m-%d')) AS year, avg(TRY_CAST(AverageTemperature AS DOUBLE)) AS m
  FROM temperatures
  WHERE Country = 'United States' AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL
    AND TRY_CAST(AverageTemperature AS DOUBLE) IS NOT NULL
    AND year(try_strptime(dt, '%Y-%m-%d')) BETWEEN 1900 AND 2013
  GROUP BY ALL
)
SELECT City, CAST(count(*) AS INTEGER) AS years, regr_slope(m, year) * 100 AS slope_c_per_century
FROM y
GROUP BY City
HAVING count(*) >= 10
