-- Each station's months against the mean of all other stations within 500 km on the sphere.
WITH readings AS (
  SELECT City, Latitude, Longitude, CAST(dt AS DATE) AS day, TRY_CAST(AverageTemperature AS DOUBLE) AS value,
    TRY_CAST(regexp_extract(Latitude, '^([0-9]+(\.[0-9]+)?)[NS]$', 1) AS DOUBLE) * CASE WHEN Latitude LIKE '%S' THEN -1 ELSE 1 END AS lat,
    TRY_CAST(regexp_extract(Longitude, '^([0-9]+(\.[0-9]+)?)[EW]$', 1) AS DOUBLE) * CASE WHEN Longitude LIKE '%W' THEN -1 ELSE 1 END AS lon
  FROM temperatures WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(dt AS DATE) IS NOT NULL
), months AS (
  SELECT City, Latitude, Longitude, lat, lon, year(day) * 12 + month(day) - 1 AS month, avg(value) AS value
  FROM readings WHERE isfinite(value) AND abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL
), stations AS (SELECT DISTINCT City, Latitude, Longitude, radians(lat) AS lat, radians(lon) AS lon FROM months
), pairs AS (
  SELECT a.City, a.Latitude, a.Longitude, b.City AS c2, b.Latitude AS la2, b.Longitude AS lo2
  FROM stations a JOIN stations b ON (a.City, a.Latitude, a.Longitude) <> (b.City, b.Latitude, b.Longitude)
    AND 2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 500
), shared AS (
  SELECT p.*, m.month, m.value, n.value AS near
  FROM pairs p JOIN months m USING (City, Latitude, Longitude)
  JOIN months n ON n.City = c2 AND n.Latitude = la2 AND n.Longitude = lo2 AND n.month = m.month
), differences AS (
  SELECT City, Latitude, Longitude, month, value - avg(near) AS difference FROM shared GROUP BY City, Latitude, Longitude, month, value
)
SELECT City, Latitude, Longitude, (SELECT count(DISTINCT (c2, la2, lo2)) FROM shared s
    WHERE s.City = d.City AND s.Latitude = d.Latitude AND s.Longitude = d.Longitude) AS neighbours,
  count(*) AS months, avg(difference) AS mean_difference, avg(abs(difference)) AS mean_abs_difference
FROM differences d GROUP BY City, Latitude, Longitude
