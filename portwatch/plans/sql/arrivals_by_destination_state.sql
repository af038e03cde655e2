SELECT g.i94_state_cd, s.state_name, g.arrivals
FROM (SELECT i94_state_cd, count(*) AS arrivals FROM {{fact_rows}} f GROUP BY 1) g
LEFT JOIN (SELECT state_cd, min(state_name) AS state_name FROM state_codes GROUP BY 1) s
  ON g.i94_state_cd = s.state_cd
