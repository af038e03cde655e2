SELECT i94_visa_cd, gender, grouping(i94_visa_cd) = 1 AS visa_all, grouping(gender) = 1 AS gender_all,
       count(*) AS arrivals
FROM {{fact_rows}} f
GROUP BY CUBE (i94_visa_cd, gender)
