SELECT i94_state_cd,
       count(*) FILTER (WHERE i94_visa_cd = 1) AS business,
       count(*) FILTER (WHERE i94_visa_cd = 2) AS pleasure,
       count(*) FILTER (WHERE i94_visa_cd = 3) AS student,
       count(*) FILTER (WHERE i94_visa_cd IS NULL OR i94_visa_cd NOT IN (1, 2, 3)) AS other,
       count(*) AS total
FROM {{fact_rows}} f
GROUP BY i94_state_cd
