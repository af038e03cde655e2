SELECT i94_state_cd, i94_city_cd, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY i94_state_cd) AS share
FROM (SELECT i94_state_cd, i94_city_cd, count(*) AS arrivals FROM {{fact_rows}} f
      WHERE i94_state_cd IS NOT NULL AND i94_city_cd IS NOT NULL GROUP BY ALL) g
