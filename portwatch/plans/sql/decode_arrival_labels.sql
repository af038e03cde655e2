SELECT f.*, cit.country_name AS citizenship_country, res.country_name AS residence_country,
       p.city_name AS port_name, s.state_name, v.visa_desc
FROM {{fact_rows}} f
LEFT JOIN {{dim_country}} cit ON TRY_CAST(cit.country_cd AS DOUBLE) = f.i94_cit
LEFT JOIN {{dim_country}} res ON TRY_CAST(res.country_cd AS DOUBLE) = f.i94_res
LEFT JOIN {{dim_city}} p ON p.city_cd = f.i94_city_cd
LEFT JOIN {{dim_state}} s ON s.state_cd = f.i94_state_cd
LEFT JOIN {{dim_visa}} v ON TRY_CAST(v.visa_cd AS DOUBLE) = f.i94_visa_cd
