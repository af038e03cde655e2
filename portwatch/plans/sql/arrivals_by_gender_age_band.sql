SELECT gender,
       CASE WHEN i94_resp_age >= 0 AND i94_resp_age < 100
            THEN CAST(floor(i94_resp_age / 10) * 10 AS INTEGER) END AS age_band,
       count(*) AS arrivals
FROM {{fact_rows}} f
GROUP BY ALL
