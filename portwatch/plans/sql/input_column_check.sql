-- Required column names each input lacks, by table.
WITH req(table_name, column_name) AS (
  VALUES
  ('country_codes', 'country_cd'), ('country_codes', 'country_name'),
  ('port_codes', 'city_cd'), ('port_codes', 'city_name'),
  ('state_codes', 'state_cd'), ('state_codes', 'state_name'),
  ('visa_codes', 'visa_cd'), ('visa_codes', 'visa_desc'),
  ('temperatures', 'dt'), ('temperatures', 'AverageTemperature'), ('temperatures', 'City'),
  ('temperatures', 'Country'),
  ('demographics', 'City'), ('demographics', 'StateCode'), ('demographics', 'MedianAge'),
  ('demographics', 'MalePopulation'), ('demographics', 'FemalePopulation'),
  ('demographics', 'TotalPopulation'), ('demographics', 'ForeignBorn'),
  ('demographics', 'AverageHouseholdSize'),
  ('arrivals', 'cicid'), ('arrivals', 'i94yr'), ('arrivals', 'i94mon'), ('arrivals', 'i94cit'),
  ('arrivals', 'i94res'), ('arrivals', 'i94port'), ('arrivals', 'arrdate'), ('arrivals', 'depdate'),
  ('arrivals', 'i94addr'), ('arrivals', 'i94bir'), ('arrivals', 'i94visa'), ('arrivals', 'visapost'),
  ('arrivals', 'dtaddto'), ('arrivals', 'admnum'), ('arrivals', 'gender'), ('arrivals', 'insnum'),
  ('arrivals', 'airline'), ('arrivals', 'fltno')
)
SELECT r.table_name, CAST(count(*) AS INTEGER) AS required,
       coalesce(string_agg(CASE WHEN i.column_name IS NULL THEN r.column_name END, ','
                           ORDER BY r.column_name), '') AS missing
FROM req r
LEFT JOIN information_schema.columns i ON i.table_name = r.table_name AND i.column_name = r.column_name
GROUP BY r.table_name
