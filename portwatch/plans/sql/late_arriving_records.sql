WITH a AS (
  SELECT CAST(i94yr AS INTEGER) AS file_year, CAST(i94mon AS INTEGER) AS file_month,
         CASE WHEN arrdate IS NULL OR isnan(arrdate) OR arrdate = 0
                   OR floor(arrdate) NOT BETWEEN -715509 AND 2936549 THEN NULL
              ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arr
  FROM arrivals
)
SELECT file_year, file_month, CAST(year(arr) AS INTEGER) AS arrival_year,
       CAST(month(arr) AS INTEGER) AS arrival_month, count(*) AS late_rows
FROM a
WHERE arr IS NOT NULL
  AND (file_year > year(arr) OR (file_year = year(arr) AND file_month > month(arr)))
GROUP BY ALL
