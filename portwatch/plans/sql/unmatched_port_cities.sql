SELECT c.city_cd, c.city_name,
       EXISTS (SELECT 1 FROM demographics d WHERE d.City = c.city_name) AS has_demographics,
       EXISTS (SELECT 1 FROM temperatures t WHERE t.Country = 'United States' AND t.City = c.city_name)
         AS has_temperature
FROM {{dim_city}} c
WHERE NOT (lower(c.city_name) LIKE 'no port code%' OR lower(c.city_name) LIKE 'collapsed%')
