-- Fact rows of the latest version of each record id: latest file month, then latest
-- dtadfile, then latest depdate, then least i94addr; remaining ties take the least
-- values of the returned columns in turn, NULL last.
WITH versions AS (
  SELECT
    cicid AS cic_id, i94yr AS i94_year, i94mon AS i94_month, i94cit AS i94_cit, i94res AS i94_res,
    i94port AS i94_city_cd,
    CASE WHEN arrdate IS NULL OR isnan(arrdate) OR arrdate = 0
              OR floor(arrdate) NOT BETWEEN -715509 AND 2936549 THEN NULL
         ELSE CAST(DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS VARCHAR) END AS arr_date,
    CASE WHEN depdate IS NULL OR isnan(depdate) OR depdate = 0
              OR floor(depdate) NOT BETWEEN -715509 AND 2936549 THEN NULL
         ELSE CAST(DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) AS VARCHAR) END AS dep_date,
    i94addr AS i94_state_cd, i94bir AS i94_resp_age, i94visa AS i94_visa_cd, visapost AS visa_post,
    dtaddto AS us_adm_date, admnum AS adm_num, gender, insnum AS ins_num, airline, fltno AS fl_num,
    dtadfile, depdate
  FROM arrivals
  WHERE cicid IS NOT NULL AND i94yr IS NOT NULL AND i94mon IS NOT NULL
)
SELECT * EXCLUDE (dtadfile, depdate)
FROM versions
QUALIFY row_number() OVER (
  PARTITION BY cic_id
  ORDER BY i94_year DESC, i94_month DESC, dtadfile DESC NULLS LAST, depdate DESC NULLS LAST, i94_state_cd NULLS LAST,
           i94_cit NULLS LAST, i94_res NULLS LAST, i94_city_cd NULLS LAST, arr_date NULLS LAST, dep_date NULLS LAST,
           i94_resp_age NULLS LAST, i94_visa_cd NULLS LAST, visa_post NULLS LAST, us_adm_date NULLS LAST,
           adm_num NULLS LAST, gender NULLS LAST, ins_num NULLS LAST, airline NULLS LAST, fl_num NULLS LAST
) = 1
