WITH p AS (
  SELECT CAST(floor(avg_temperature / 10) * 10 AS INTEGER) AS band_f, city_name, i94_state_cd
  FROM {{arrivals_with_city_profile}} x
  WHERE avg_temperature IS NOT NULL
)
SELECT band_f, count(*) AS arrivals,
       count(DISTINCT city_name || chr(1) || coalesce(i94_state_cd, chr(2))) AS cities
FROM p
GROUP BY band_f
