SELECT i94_month, airline, arrivals,
       CAST(rank() OVER (PARTITION BY i94_month ORDER BY arrivals DESC) AS INTEGER) AS rank
FROM (SELECT i94_month, airline, count(*) AS arrivals FROM {{fact_rows}} f
      WHERE airline IS NOT NULL GROUP BY ALL) g
