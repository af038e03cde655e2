-- The fact table: 18 renamed arrival columns, day counts decoded to text, distinct rows.
SELECT DISTINCT
  cicid AS cic_id,
  i94yr AS i94_year,
  i94mon AS i94_month,
  i94cit AS i94_cit,
  i94res AS i94_res,
  i94port AS i94_city_cd,
  CASE WHEN arrdate IS NULL OR isnan(arrdate) OR arrdate = 0
            OR floor(arrdate) NOT BETWEEN -715509 AND 2936549 THEN NULL
       ELSE CAST(DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS VARCHAR) END AS arr_date,
  CASE WHEN depdate IS NULL OR isnan(depdate) OR depdate = 0
            OR floor(depdate) NOT BETWEEN -715509 AND 2936549 THEN NULL
       ELSE CAST(DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) AS VARCHAR) END AS dep_date,
  i94addr AS i94_state_cd,
  i94bir AS i94_resp_age,
  i94visa AS i94_visa_cd,
  visapost AS visa_post,
  dtaddto AS us_adm_date,
  admnum AS adm_num,
  gender,
  insnum AS ins_num,
  airline,
  fltno AS fl_num
FROM arrivals
