WITH g AS (SELECT visa_post, count(*) AS arrivals FROM {{fact_rows}} f GROUP BY visa_post)
SELECT visa_post, arrivals, arrivals / (SELECT sum(arrivals) FROM g) AS share FROM g
