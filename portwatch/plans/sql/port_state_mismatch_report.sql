WITH ps AS (
  SELECT city_cd, min(trim(state_cd)) AS port_state
  FROM port_codes GROUP BY city_cd HAVING count(DISTINCT trim(state_cd)) = 1
)
SELECT f.i94_city_cd, ps.port_state, count(*) AS arrivals,
       count(*) FILTER (WHERE f.i94_state_cd IS NOT NULL AND f.i94_state_cd <> ps.port_state) AS mismatched,
       count(*) FILTER (WHERE f.i94_state_cd IS NULL) AS no_state
FROM {{fact_rows}} f JOIN ps ON f.i94_city_cd = ps.city_cd
GROUP BY ALL
