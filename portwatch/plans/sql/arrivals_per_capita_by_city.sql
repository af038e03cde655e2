WITH d AS {{dim_city_demographics}},
pops AS (SELECT DISTINCT city, state_cd, total_pop FROM d WHERE TRY_CAST(total_pop AS BIGINT) > 0),
c AS (
  SELECT city_name, i94_state_cd, total_pop, count(*) AS n
  FROM {{arrivals_with_city_profile}} p WHERE total_pop IS NOT NULL GROUP BY ALL
)
SELECT pops.city, pops.state_cd, TRY_CAST(pops.total_pop AS BIGINT) AS total_pop,
       coalesce(c.n, 0) AS arrivals,
       coalesce(c.n, 0) * 1000.0 / TRY_CAST(pops.total_pop AS BIGINT) AS per_1000
FROM pops
LEFT JOIN c ON pops.city = c.city_name AND pops.state_cd = c.i94_state_cd AND pops.total_pop = c.total_pop
