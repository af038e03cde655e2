-- The six warehouse views: columns in build order and row counts.
SELECT 'dim_country' AS view_name, 'country_cd,country_name' AS column_names,
       (SELECT count(*) FROM {{dim_country}} a) AS row_count
UNION ALL
SELECT 'dim_city', 'city_cd,city_name', (SELECT count(*) FROM {{dim_city}} a)
UNION ALL
SELECT 'dim_state', 'state_cd,state_name', (SELECT count(*) FROM {{dim_state}} a)
UNION ALL
SELECT 'dim_visa', 'visa_cd,visa_desc', (SELECT count(*) FROM {{dim_visa}} a)
UNION ALL
SELECT 'dim_city_demographics',
       'city,state_cd,median_age,male_pop,female_pop,total_pop,foreign_born_pop,avg_hh_size,avg_temperature',
       (SELECT count(*) FROM {{dim_city_demographics}} a)
UNION ALL
SELECT 'fact_immigration_i94',
       'cic_id,i94_year,i94_month,i94_cit,i94_res,i94_city_cd,arr_date,dep_date,i94_state_cd,i94_resp_age,i94_visa_cd,visa_post,us_adm_date,adm_num,gender,ins_num,airline,fl_num',
       (SELECT count(*) FROM {{fact_rows}} a)
