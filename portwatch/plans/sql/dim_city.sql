SELECT DISTINCT city_cd, city_name FROM port_codes
