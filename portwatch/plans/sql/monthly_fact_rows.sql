SELECT cic_id, CAST(i94_year AS INTEGER) AS i94_year, CAST(i94_month AS INTEGER) AS i94_month,
       i94_cit, i94_res, i94_city_cd, arr_date, dep_date, i94_state_cd, i94_resp_age, i94_visa_cd,
       visa_post, us_adm_date, adm_num, gender, ins_num, airline, fl_num
FROM {{fact_rows}} f
