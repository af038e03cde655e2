SELECT airline, fl_num, arr_date, count(*) AS arrivals
FROM {{fact_rows}} f
WHERE airline IS NOT NULL AND fl_num IS NOT NULL AND arr_date IS NOT NULL
GROUP BY ALL
ORDER BY arrivals DESC, airline, fl_num, arr_date
LIMIT 20
