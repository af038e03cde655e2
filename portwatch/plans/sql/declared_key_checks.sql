-- NULL and repeated declared-key values of each warehouse table.
WITH
c AS {{dim_country}}, ci AS {{dim_city}}, s AS {{dim_state}}, v AS {{dim_visa}},
d AS {{dim_city_demographics}}, f AS {{fact_rows}},
k AS (
  SELECT 'dim_country' AS table_name, 'country_cd' AS key_columns,
         (SELECT count(*) FROM c WHERE country_cd IS NULL) AS null_key_rows,
         (SELECT list(n) FROM (SELECT count(*) AS n FROM c WHERE country_cd IS NOT NULL GROUP BY country_cd)) AS ns
  UNION ALL
  SELECT 'dim_city', 'city_cd,city_name',
         (SELECT count(*) FROM ci WHERE city_cd IS NULL OR city_name IS NULL),
         (SELECT list(n) FROM (SELECT count(*) AS n FROM ci WHERE city_cd IS NOT NULL AND city_name IS NOT NULL
                               GROUP BY city_cd, city_name))
  UNION ALL
  SELECT 'dim_state', 'state_cd', (SELECT count(*) FROM s WHERE state_cd IS NULL),
         (SELECT list(n) FROM (SELECT count(*) AS n FROM s WHERE state_cd IS NOT NULL GROUP BY state_cd))
  UNION ALL
  SELECT 'dim_visa', 'visa_cd', (SELECT count(*) FROM v WHERE visa_cd IS NULL),
         (SELECT list(n) FROM (SELECT count(*) AS n FROM v WHERE visa_cd IS NOT NULL GROUP BY visa_cd))
  UNION ALL
  SELECT 'dim_city_demographics', 'city,state_cd',
         (SELECT count(*) FROM d WHERE city IS NULL OR state_cd IS NULL),
         (SELECT list(n) FROM (SELECT count(*) AS n FROM d WHERE city IS NOT NULL AND state_cd IS NOT NULL
                               GROUP BY city, state_cd))
  UNION ALL
  SELECT 'fact_immigration_i94', 'cic_id', (SELECT count(*) FROM f WHERE cic_id IS NULL),
         (SELECT list(n) FROM (SELECT count(*) AS n FROM f WHERE cic_id IS NOT NULL GROUP BY cic_id))
)
SELECT table_name, key_columns, null_key_rows,
       CAST(len(list_filter(coalesce(ns, []), lambda x: x > 1)) AS BIGINT) AS repeated_keys,
       CAST(coalesce(list_sum(list_filter(coalesce(ns, []), lambda x: x > 1)), 0) AS BIGINT) AS rows_in_repeats,
       null_key_rows = 0 AND len(list_filter(coalesce(ns, []), lambda x: x > 1)) = 0 AS key_valid
FROM k
