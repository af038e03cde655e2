WITH t AS (SELECT DISTINCT state_cd, city, total_pop, foreign_born_pop FROM {{dim_city_demographics}} d)
SELECT state_cd, count(DISTINCT city) AS cities,
       sum(TRY_CAST(total_pop AS BIGINT)) AS total_pop,
       sum(TRY_CAST(foreign_born_pop AS BIGINT)) AS foreign_born,
       CASE WHEN sum(TRY_CAST(total_pop AS BIGINT)) <> 0
            THEN sum(TRY_CAST(foreign_born_pop AS BIGINT)) / sum(TRY_CAST(total_pop AS BIGINT)) END
         AS foreign_born_share
FROM t
GROUP BY state_cd
