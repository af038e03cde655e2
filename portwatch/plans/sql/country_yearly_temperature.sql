SELECT Country, year, count(*) AS cities, avg(mean_c) AS mean_c
FROM {{city_yearly_temperature}} c
WHERE mean_c IS NOT NULL
GROUP BY ALL
