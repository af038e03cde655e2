WITH f AS (
  SELECT i94_cit, CAST(try_strptime(us_adm_date, '%m%d%Y') AS DATE) AS admitted_until, CAST(dep_date AS DATE) AS dep
  FROM {{fact_rows}} x
), counts AS (
  SELECT i94_cit, count(*) AS arrivals, count(admitted_until) AS dated_arrivals,
         count(*) FILTER (WHERE dep > admitted_until OR (dep IS NULL AND admitted_until < DATE '2017-01-01')) AS overstays
  FROM f GROUP BY i94_cit
)
SELECT i94_cit,
       (SELECT min(country_name) FROM country_codes WHERE TRY_CAST(country_cd AS DOUBLE) = i94_cit) AS country_name,
       arrivals, dated_arrivals, overstays, overstays / nullif(dated_arrivals, 0) AS overstay_rate
FROM counts
