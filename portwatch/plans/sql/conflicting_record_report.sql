SELECT cic_id, count(*) AS versions
FROM {{fact_rows}} f
WHERE cic_id IS NOT NULL
GROUP BY cic_id
HAVING count(*) > 1
