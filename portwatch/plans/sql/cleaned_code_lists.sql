-- The four code lists with trimmed fields, blanks as NULL, no repeats, placeholders flagged.
WITH c AS (
  SELECT DISTINCT 'country' AS list_name, nullif(trim(country_cd), '') AS code,
         nullif(trim(country_name), '') AS label, CAST(NULL AS VARCHAR) AS state_cd FROM country_codes
  UNION ALL
  SELECT DISTINCT 'port', nullif(trim(city_cd), ''), nullif(trim(city_name), ''), nullif(trim(state_cd), '')
  FROM port_codes
  UNION ALL
  SELECT DISTINCT 'state', nullif(trim(state_cd), ''), nullif(trim(state_name), ''), NULL FROM state_codes
  UNION ALL
  SELECT DISTINCT 'visa', nullif(trim(visa_cd), ''), nullif(trim(visa_desc), ''), NULL FROM visa_codes
)
SELECT *, label IS NULL OR lower(label) LIKE 'invalid:%' OR lower(label) LIKE 'collapsed%'
          OR lower(label) LIKE 'no country code%' OR lower(label) LIKE 'no port code%' AS is_placeholder
FROM c
