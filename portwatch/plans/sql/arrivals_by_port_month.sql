SELECT g.i94_city_cd, c.city_name, g.i94_month, g.arrivals
FROM (SELECT i94_city_cd, i94_month, count(*) AS arrivals FROM {{fact_rows}} f GROUP BY ALL) g
LEFT JOIN (SELECT city_cd, min(city_name) AS city_name FROM port_codes GROUP BY city_cd) c
  ON g.i94_city_cd = c.city_cd
