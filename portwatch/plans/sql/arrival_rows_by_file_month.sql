SELECT i94yr, i94mon, count(*) AS rows, count(DISTINCT cicid) AS distinct_records
FROM arrivals
GROUP BY ALL
