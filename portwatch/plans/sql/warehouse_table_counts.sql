-- Row and distinct-row counts of the six warehouse tables, in build order.
WITH t AS (
  SELECT 'dim_country' AS table_name, (SELECT count(*) FROM {{dim_country}} a) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM {{dim_country}} b)) AS distinct_row_count
  UNION ALL
  SELECT 'dim_city', (SELECT count(*) FROM {{dim_city}} a), (SELECT count(*) FROM (SELECT DISTINCT * FROM {{dim_city}} b))
  UNION ALL
  SELECT 'dim_state', (SELECT count(*) FROM {{dim_state}} a), (SELECT count(*) FROM (SELECT DISTINCT * FROM {{dim_state}} b))
  UNION ALL
  SELECT 'dim_visa', (SELECT count(*) FROM {{dim_visa}} a), (SELECT count(*) FROM (SELECT DISTINCT * FROM {{dim_visa}} b))
  UNION ALL
  SELECT 'dim_city_demographics', (SELECT count(*) FROM {{dim_city_demographics}} a),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM {{dim_city_demographics}} b))
  UNION ALL
  SELECT 'fact_immigration_i94', (SELECT count(*) FROM {{fact_rows}} a),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM {{fact_rows}} b))
)
SELECT table_name, row_count, distinct_row_count, row_count > 0 AS not_empty,
       row_count = distinct_row_count AS rows_unique
FROM t
