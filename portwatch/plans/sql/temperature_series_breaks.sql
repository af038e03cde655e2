-- Months at which a station's departures from its usual months shift by half a degree or more
-- between the ten years before and the ten years from then on, the largest shift within ten years.
WITH readings AS (
  SELECT City, Latitude, Longitude, CAST(dt AS DATE) AS day, TRY_CAST(AverageTemperature AS DOUBLE) AS value,
    TRY_CAST(regexp_extract(Latitude, '^([0-9]+(\.[0-9]+)?)[NS]$', 1) AS DOUBLE) * CASE WHEN Latitude LIKE '%S' THEN -1 ELSE 1 END AS lat,
    TRY_CAST(regexp_extract(Longitude, '^([0-9]+(\.[0-9]+)?)[EW]$', 1) AS DOUBLE) * CASE WHEN Longitude LIKE '%W' THEN -1 ELSE 1 END AS lon
  FROM temperatures WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(dt AS DATE) IS NOT NULL
), months AS (
  SELECT City, Latitude, Longitude, lat, lon, year(day) * 12 + month(day) - 1 AS month, avg(value) AS value
  FROM readings WHERE isfinite(value) AND abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL
), departures AS (
  SELECT *, value - avg(value) OVER (PARTITION BY City, Latitude, Longitude, month % 12) AS departure FROM months
), shifts AS (
  SELECT *, CASE WHEN count(departure) OVER before >= 60 AND count(departure) OVER after >= 60
                 THEN avg(departure) OVER after - avg(departure) OVER before END AS shift
  FROM departures
  WINDOW before AS (PARTITION BY City, Latitude, Longitude ORDER BY month RANGE BETWEEN 120 PRECEDING AND 1 PRECEDING),
         after AS (PARTITION BY City, Latitude, Longitude ORDER BY month RANGE BETWEEN CURRENT ROW AND 119 FOLLOWING)
)
SELECT City, Latitude, Longitude, make_date(CAST(month // 12 AS INTEGER), CAST(month % 12 + 1 AS INTEGER), 1) AS break_month, shift
FROM shifts s
WHERE abs(shift) >= 0.5 AND NOT EXISTS (
  SELECT 1 FROM shifts o
  WHERE o.City = s.City AND o.Latitude = s.Latitude AND o.Longitude = s.Longitude AND o.month BETWEEN s.month - 120 AND s.month + 120
    AND (round(abs(o.shift), 9) > round(abs(s.shift), 9) OR (round(abs(o.shift), 9) = round(abs(s.shift), 9) AND o.month < s.month)))
