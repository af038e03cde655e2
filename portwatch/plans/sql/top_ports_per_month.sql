SELECT * FROM (
  SELECT i94_month, i94_city_cd, arrivals,
         CAST(rank() OVER (PARTITION BY i94_month ORDER BY arrivals DESC) AS INTEGER) AS rank
  FROM (SELECT i94_month, i94_city_cd, count(*) AS arrivals FROM {{fact_rows}} f
        WHERE i94_city_cd IS NOT NULL GROUP BY ALL) g
) r WHERE rank <= 3
