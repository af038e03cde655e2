SELECT DISTINCT state_cd, state_name FROM state_codes
