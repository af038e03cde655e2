WITH g AS (SELECT i94_visa_cd, count(*) AS arrivals FROM {{fact_rows}} f GROUP BY i94_visa_cd)
SELECT g.i94_visa_cd, v.visa_desc, g.arrivals, g.arrivals / (SELECT sum(arrivals) FROM g) AS share
FROM g
LEFT JOIN (SELECT TRY_CAST(visa_cd AS DOUBLE) AS cd, min(visa_desc) AS visa_desc
           FROM visa_codes GROUP BY 1) v ON g.i94_visa_cd = v.cd
