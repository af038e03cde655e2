SELECT 'arrivals' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM arrivals)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM arrivals)) AS repeated_rows
FROM arrivals
UNION ALL
SELECT 'temperatures' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM temperatures)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM temperatures)) AS repeated_rows
FROM temperatures
UNION ALL
SELECT 'demographics' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM demographics)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM demographics)) AS repeated_rows
FROM demographics
UNION ALL
SELECT 'port_codes' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM port_codes)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM port_codes)) AS repeated_rows
FROM port_codes
UNION ALL
SELECT 'country_codes' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM country_codes)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM country_codes)) AS repeated_rows
FROM country_codes
UNION ALL
SELECT 'state_codes' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM state_codes)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM state_codes)) AS repeated_rows
FROM state_codes
UNION ALL
SELECT 'visa_codes' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM visa_codes)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM visa_codes)) AS repeated_rows
FROM visa_codes
