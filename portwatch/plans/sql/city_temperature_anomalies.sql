WITH r AS (
  SELECT City, CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS day, TRY_CAST(AverageTemperature AS DOUBLE) AS reading
  FROM temperatures
  WHERE Country = 'United States' AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL
    AND TRY_CAST(AverageTemperature AS DOUBLE) IS NOT NULL
),
b AS (
  SELECT City, month(day) AS m, count(*) AS n, avg(reading) AS baseline_mean, stddev_samp(reading) AS baseline_sd
  FROM r WHERE year(day) BETWEEN 1951 AND 1980 GROUP BY ALL
)
SELECT * FROM (
  SELECT r.City, r.day AS dt, r.reading, b.baseline_mean, b.baseline_sd,
         (r.reading - b.baseline_mean) / b.baseline_sd AS z
  FROM r JOIN b ON r.City = b.City AND month(r.day) = b.m
  WHERE b.n >= 5 AND b.baseline_sd > 0
) x WHERE abs(z) >= 3
