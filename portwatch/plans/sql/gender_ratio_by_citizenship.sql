SELECT i94_cit, count(*) AS arrivals,
       count(*) FILTER (WHERE gender = 'F') AS female,
       count(*) FILTER (WHERE gender = 'M') AS male,
       CASE WHEN count(*) FILTER (WHERE gender IN ('F', 'M')) > 0
            THEN count(*) FILTER (WHERE gender = 'F') / count(*) FILTER (WHERE gender IN ('F', 'M')) END
         AS female_share
FROM {{fact_rows}} f
GROUP BY i94_cit
