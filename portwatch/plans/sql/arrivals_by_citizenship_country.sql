WITH g AS (SELECT i94_cit, count(*) AS arrivals FROM {{fact_rows}} f GROUP BY i94_cit)
SELECT g.i94_cit, c.country_name, g.arrivals, g.arrivals / (SELECT sum(arrivals) FROM g) AS share
FROM g
LEFT JOIN (SELECT TRY_CAST(country_cd AS DOUBLE) AS cd, min(country_name) AS country_name
           FROM country_codes GROUP BY 1) c ON g.i94_cit = c.cd
