SELECT CASE i94mode WHEN 1 THEN 'air' WHEN 2 THEN 'sea' WHEN 3 THEN 'land'
                    WHEN 9 THEN 'not reported' ELSE 'unknown' END AS mode,
       count(*) AS arrivals
FROM (SELECT DISTINCT * FROM arrivals) r
GROUP BY 1
