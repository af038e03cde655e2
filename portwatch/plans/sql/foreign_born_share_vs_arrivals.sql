WITH pc AS {{arrivals_per_capita_by_city}},
d AS {{dim_city_demographics}},
pairs AS (
  SELECT DISTINCT pc.city, pc.state_cd, pc.total_pop,
         TRY_CAST(d.foreign_born_pop AS DOUBLE) / pc.total_pop AS share,
         CAST(pc.arrivals AS DOUBLE) AS arrivals
  FROM pc JOIN d ON pc.city = d.city AND pc.state_cd = d.state_cd
                AND pc.total_pop = TRY_CAST(d.total_pop AS BIGINT)
  WHERE TRY_CAST(d.foreign_born_pop AS DOUBLE) IS NOT NULL
)
SELECT count(*) AS cities,
       CASE WHEN stddev_samp(share) * stddev_samp(arrivals) <> 0
            THEN covar_samp(share, arrivals) / (stddev_samp(share) * stddev_samp(arrivals)) END AS pearson_r
FROM pairs
