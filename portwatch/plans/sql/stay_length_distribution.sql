WITH s AS (
  SELECT i94_visa_cd, date_diff('day', CAST(arr_date AS DATE), CAST(dep_date AS DATE)) AS d
  FROM {{fact_rows}} f
  WHERE arr_date IS NOT NULL AND dep_date IS NOT NULL
)
SELECT i94_visa_cd,
       CASE WHEN d < 0 THEN 'negative' WHEN d = 0 THEN '0' WHEN d <= 3 THEN '1-3'
            WHEN d <= 7 THEN '4-7' WHEN d <= 14 THEN '8-14' WHEN d <= 30 THEN '15-30'
            WHEN d <= 90 THEN '31-90' WHEN d <= 180 THEN '91-180' ELSE '>180' END AS stay_bucket,
       count(*) AS arrivals
FROM s
GROUP BY ALL
