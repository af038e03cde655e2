WITH f AS (
  SELECT cic_id, adm_num, CAST(try_strptime(us_adm_date, '%m%d%Y') AS DATE) AS admitted_until,
         dep_date, CAST(dep_date AS DATE) AS dep
  FROM {{fact_rows}} x
)
SELECT cic_id, adm_num, admitted_until, dep_date,
       CAST(date_diff('day', admitted_until, coalesce(dep, DATE '2017-01-01')) AS INTEGER) AS overstay_days
FROM f
WHERE admitted_until IS NOT NULL
  AND (dep > admitted_until OR (dep IS NULL AND admitted_until < DATE '2017-01-01'))
