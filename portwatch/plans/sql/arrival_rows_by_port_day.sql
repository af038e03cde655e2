SELECT i94port, DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS arr_day, count(*) AS rows
FROM arrivals
WHERE NOT (arrdate IS NULL OR isnan(arrdate) OR arrdate = 0 OR floor(arrdate) NOT BETWEEN -715509 AND 2936549)
GROUP BY ALL
