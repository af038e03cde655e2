WITH g AS (
  SELECT i94_city_cd, i94_year, i94_month, count(*) AS arrivals
  FROM {{fact_rows}} f WHERE i94_city_cd IS NOT NULL AND i94_month IS NOT NULL GROUP BY ALL
),
p AS (
  SELECT g.*, CASE WHEN g.i94_month = 1 THEN NULL ELSE coalesce(h.arrivals, 0) END AS prev_arrivals
  FROM g LEFT JOIN g h
    ON h.i94_city_cd = g.i94_city_cd AND h.i94_year IS NOT DISTINCT FROM g.i94_year
   AND h.i94_month = g.i94_month - 1
)
SELECT i94_city_cd, i94_year, i94_month, arrivals, prev_arrivals,
       arrivals - prev_arrivals AS change,
       CASE WHEN prev_arrivals <> 0 THEN (arrivals - prev_arrivals) / prev_arrivals END AS pct_change
FROM p
