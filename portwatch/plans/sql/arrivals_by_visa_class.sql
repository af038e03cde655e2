SELECT i94visa, visatype, count(*) AS arrivals
FROM (SELECT DISTINCT * FROM arrivals) r
GROUP BY ALL
