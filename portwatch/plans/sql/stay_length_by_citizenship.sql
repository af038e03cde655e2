WITH s AS (
  SELECT i94_cit, date_diff('day', CAST(arr_date AS DATE), CAST(dep_date AS DATE)) AS d
  FROM {{fact_rows}} f
  WHERE arr_date IS NOT NULL AND dep_date IS NOT NULL
)
SELECT i94_cit, count(*) AS stays, avg(d) AS mean_stay,
       CAST(quantile_cont(d, 0.5) AS DOUBLE) AS median_stay, CAST(max(d) AS INTEGER) AS max_stay
FROM s
WHERE d >= 0
GROUP BY i94_cit
