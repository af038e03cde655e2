WITH names AS (
  SELECT 1 AS place, 'ports' AS source, city_name AS name FROM {{dim_city}}
  WHERE NOT (lower(city_name) LIKE 'no port code%' OR lower(city_name) LIKE 'collapsed%')
  UNION SELECT 2, 'demographics', City FROM demographics
  UNION SELECT 3, 'temperatures', City FROM temperatures WHERE Country = 'United States'
), plain AS (
  SELECT *, trim(regexp_replace(strip_accents(lower(name)), '[^\p{L}\p{N}]+', ' ', 'g')) AS text FROM names
)
SELECT a.source AS source_a, a.name AS name_a, b.source AS source_b, b.name AS name_b,
       CAST(levenshtein(a.text, b.text) AS INTEGER) AS edits
FROM plain a JOIN plain b ON a.place < b.place AND a.name <> b.name AND a.text <> '' AND b.text <> ''
WHERE levenshtein(a.text, b.text) * 3 <= greatest(length(a.text), length(b.text))
