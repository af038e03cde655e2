SELECT DISTINCT visa_cd, visa_desc FROM visa_codes
