WITH d AS (
  SELECT CAST(arr_date AS DATE) AS day, count(*) AS n
  FROM {{fact_rows}} f WHERE arr_date IS NOT NULL GROUP BY 1
),
spine AS (
  SELECT CAST(unnest(generate_series(CAST((SELECT min(day) FROM d) AS TIMESTAMP),
                                     CAST((SELECT max(day) FROM d) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS arr_date
),
filled AS (SELECT s.arr_date, coalesce(d.n, 0) AS arrivals FROM spine s LEFT JOIN d ON s.arr_date = d.day)
SELECT arr_date, arrivals,
       CAST(sum(arrivals) OVER w AS BIGINT) AS rolling_7d,
       sum(arrivals) OVER w / 7.0 AS rolling_7d_avg
FROM filled
WINDOW w AS (ORDER BY arr_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
