SELECT * FROM (
  SELECT i94_city_cd, i94_cit, arrivals,
         CAST(rank() OVER (PARTITION BY i94_city_cd ORDER BY arrivals DESC) AS INTEGER) AS rank
  FROM (SELECT i94_city_cd, i94_cit, count(*) AS arrivals FROM {{fact_rows}} f
        WHERE i94_city_cd IS NOT NULL AND i94_cit IS NOT NULL GROUP BY ALL) g
) r WHERE rank <= 5
