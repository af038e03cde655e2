-- Runs of admission numbers on one flight and day, each at most ten after the one before.
WITH numbers AS (
  SELECT DISTINCT airline, fltno AS fl_num,
    CAST(DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS VARCHAR) AS arr_date, admnum AS adm_num
  FROM arrivals
  WHERE airline IS NOT NULL AND fltno IS NOT NULL AND admnum IS NOT NULL
    AND arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate <> 0 AND floor(arrdate) BETWEEN -715509 AND 2936549
), marked AS (
  SELECT *, coalesce(adm_num - lag(adm_num) OVER flight > 10, true) AS begins
  FROM numbers WINDOW flight AS (PARTITION BY airline, fl_num, arr_date ORDER BY adm_num)
), parties AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY airline, fl_num, arr_date ORDER BY adm_num) AS party FROM marked
)
SELECT airline, fl_num, arr_date, min(adm_num) AS first_adm_num, max(adm_num) AS last_adm_num, count(*) AS travellers
FROM parties GROUP BY airline, fl_num, arr_date, party
