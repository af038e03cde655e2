SELECT * FROM {{fact_rows}} f
ORDER BY cic_id NULLS FIRST, i94_year NULLS FIRST, i94_month NULLS FIRST, i94_cit NULLS FIRST,
         i94_res NULLS FIRST, i94_city_cd NULLS FIRST, arr_date NULLS FIRST, dep_date NULLS FIRST,
         i94_state_cd NULLS FIRST, i94_resp_age NULLS FIRST, i94_visa_cd NULLS FIRST,
         visa_post NULLS FIRST, us_adm_date NULLS FIRST, adm_num NULLS FIRST, gender NULLS FIRST,
         ins_num NULLS FIRST, airline NULLS FIRST, fl_num NULLS FIRST
LIMIT 5
