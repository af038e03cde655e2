-- Rows whose non-NULL code has no row in its dimension, per declared link.
WITH
c AS {{dim_country}}, ci AS {{dim_city}}, s AS {{dim_state}}, v AS {{dim_visa}},
d AS {{dim_city_demographics}}, f AS {{fact_rows}},
links AS (
  SELECT 'fact_immigration_i94' AS child_table, 'i94_cit' AS child_column, 'dim_country' AS parent_table,
         CAST(i94_cit AS VARCHAR) AS code,
         NOT EXISTS (SELECT 1 FROM c WHERE TRY_CAST(c.country_cd AS DOUBLE) = f.i94_cit) AS orphan
  FROM f WHERE i94_cit IS NOT NULL
  UNION ALL
  SELECT 'fact_immigration_i94', 'i94_res', 'dim_country', CAST(i94_res AS VARCHAR),
         NOT EXISTS (SELECT 1 FROM c WHERE TRY_CAST(c.country_cd AS DOUBLE) = f.i94_res)
  FROM f WHERE i94_res IS NOT NULL
  UNION ALL
  SELECT 'fact_immigration_i94', 'i94_city_cd', 'dim_city', i94_city_cd,
         NOT EXISTS (SELECT 1 FROM ci WHERE ci.city_cd = f.i94_city_cd)
  FROM f WHERE i94_city_cd IS NOT NULL
  UNION ALL
  SELECT 'fact_immigration_i94', 'i94_state_cd', 'dim_state', i94_state_cd,
         NOT EXISTS (SELECT 1 FROM s WHERE s.state_cd = f.i94_state_cd)
  FROM f WHERE i94_state_cd IS NOT NULL
  UNION ALL
  SELECT 'fact_immigration_i94', 'i94_visa_cd', 'dim_visa', CAST(i94_visa_cd AS VARCHAR),
         NOT EXISTS (SELECT 1 FROM v WHERE TRY_CAST(v.visa_cd AS DOUBLE) = f.i94_visa_cd)
  FROM f WHERE i94_visa_cd IS NOT NULL
  UNION ALL
  SELECT 'dim_city_demographics', 'state_cd', 'dim_state', state_cd,
         NOT EXISTS (SELECT 1 FROM s WHERE s.state_cd = d.state_cd)
  FROM d WHERE state_cd IS NOT NULL
)
SELECT child_table, child_column, parent_table, count(*) AS checked_rows,
       count(*) FILTER (WHERE orphan) AS orphan_rows,
       count(DISTINCT code) FILTER (WHERE orphan) AS orphan_codes
FROM links
GROUP BY ALL
