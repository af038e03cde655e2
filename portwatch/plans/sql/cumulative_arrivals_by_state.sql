SELECT i94_state_cd, i94_year, i94_month, arrivals,
       sum(arrivals) OVER (PARTITION BY i94_state_cd, i94_year ORDER BY i94_month) AS cumulative
FROM (SELECT i94_state_cd, i94_year, i94_month, count(*) AS arrivals
      FROM {{fact_rows}} f GROUP BY ALL) g
