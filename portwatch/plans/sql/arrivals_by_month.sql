SELECT i94_month, count(*) AS arrivals
FROM {{fact_rows}} f
GROUP BY i94_month
ORDER BY arrivals DESC, i94_month ASC NULLS FIRST
