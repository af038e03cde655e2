SELECT CAST(grouping(i94_state_cd) + grouping(i94_city_cd) AS INTEGER) AS level,
       i94_state_cd, i94_city_cd, count(*) AS arrivals
FROM {{fact_rows}} f
GROUP BY ROLLUP (i94_state_cd, i94_city_cd)
