WITH g AS (
  SELECT i94_city_cd, CAST(isodow(CAST(arr_date AS DATE)) AS INTEGER) AS day_of_week, count(*) AS arrivals
  FROM {{fact_rows}} f
  WHERE i94_city_cd IS NOT NULL AND arr_date IS NOT NULL
  GROUP BY ALL
)
SELECT i94_city_cd, day_of_week, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY i94_city_cd) AS share
FROM g
