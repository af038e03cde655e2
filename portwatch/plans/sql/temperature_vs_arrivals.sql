WITH g AS (
  SELECT city_name, i94_state_cd, CAST(count(*) AS DOUBLE) AS n, max(avg_temperature) AS t
  FROM {{arrivals_with_city_profile}} p WHERE avg_temperature IS NOT NULL GROUP BY ALL
)
SELECT count(*) AS cities,
       CASE WHEN stddev_samp(n) * stddev_samp(t) <> 0
            THEN covar_samp(n, t) / (stddev_samp(n) * stddev_samp(t)) END AS pearson_r
FROM g
