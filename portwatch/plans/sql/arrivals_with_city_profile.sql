-- Each arrival at a known port with its city's demographics and temperature.
SELECT f.cic_id, f.i94_year, f.i94_month, f.i94_city_cd, c.city_name, f.i94_state_cd,
       f.arr_date, f.dep_date, f.ins_num,
       d.male_pop, d.female_pop, d.total_pop, d.avg_temperature, d.median_age, d.avg_hh_size
FROM {{fact_rows}} f
JOIN {{dim_city}} c ON f.i94_city_cd = c.city_cd
LEFT JOIN {{dim_city_demographics}} d ON c.city_name = d.city AND f.i94_state_cd = d.state_cd
