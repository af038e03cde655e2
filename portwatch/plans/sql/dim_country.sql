SELECT DISTINCT country_cd, country_name FROM country_codes
