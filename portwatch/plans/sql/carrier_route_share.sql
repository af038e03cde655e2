WITH g AS (
  SELECT i94_city_cd, i94_cit, airline, count(*) AS arrivals
  FROM {{fact_rows}} f
  WHERE i94_city_cd IS NOT NULL AND i94_cit IS NOT NULL AND airline IS NOT NULL
  GROUP BY ALL
)
SELECT i94_city_cd, i94_cit, airline, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY i94_city_cd, i94_cit) AS share
FROM g
