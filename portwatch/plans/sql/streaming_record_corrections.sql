WITH versions AS (
  SELECT DISTINCT cicid, i94yr, i94mon, dtadfile, depdate, i94addr FROM arrivals WHERE dtadfile IS NOT NULL
)
SELECT o.cicid, o.i94yr AS old_i94yr, o.i94mon AS old_i94mon, o.dtadfile AS old_dtadfile, o.depdate AS old_depdate,
       o.i94addr AS old_i94addr, n.i94yr AS new_i94yr, n.i94mon AS new_i94mon, n.dtadfile AS new_dtadfile,
       n.depdate AS new_depdate, n.i94addr AS new_i94addr
FROM versions o JOIN versions n ON o.cicid = n.cicid AND n.dtadfile > o.dtadfile
WHERE (n.i94yr - o.i94yr) * 12 + n.i94mon - o.i94mon BETWEEN 0 AND 3
  AND (n.depdate IS DISTINCT FROM o.depdate OR n.i94addr IS DISTINCT FROM o.i94addr)
