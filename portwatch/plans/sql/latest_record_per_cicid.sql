SELECT cicid, dtadfile, arrdate, depdate, i94addr, i94port
FROM arrivals
WHERE cicid IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY cicid
  ORDER BY dtadfile DESC NULLS LAST, depdate DESC NULLS LAST, i94addr ASC NULLS LAST,
           arrdate ASC NULLS LAST, i94port ASC NULLS LAST
) = 1
