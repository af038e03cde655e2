SELECT CAST(isodow(CAST(arr_date AS DATE)) AS INTEGER) AS day_of_week, count(*) AS arrivals
FROM {{fact_rows}} f
WHERE arr_date IS NOT NULL
GROUP BY 1
