SELECT CAST(row_number() OVER (ORDER BY avg_temperature DESC, t_city) AS INTEGER) AS rank,
       t_city, avg_temperature
FROM {{city_temperature}} c
WHERE avg_temperature IS NOT NULL
ORDER BY rank
LIMIT 10
