-- NULL count and share per column, and all-NULL rows, of the three large inputs.
SELECT 'arrivals' AS table_name, 'cicid' AS column_name, count(*) FILTER (WHERE "cicid" IS NULL) AS null_count,
       count(*) FILTER (WHERE "cicid" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94yr' AS column_name, count(*) FILTER (WHERE "i94yr" IS NULL) AS null_count,
       count(*) FILTER (WHERE "i94yr" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94mon' AS column_name, count(*) FILTER (WHERE "i94mon" IS NULL) AS null_count,
       count(*) FILTER (WHERE "i94mon" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94cit' AS column_name, count(*) FILTER (WHERE "i94cit" IS NULL) AS null_count,
       count(*) FILTER (WHERE "i94cit" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94res' AS column_name, count(*) FILTER (WHERE "i94res" IS NULL) AS null_count,
       count(*) FILTER (WHERE "i94res" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94port' AS column_name, count(*) FILTER (WHERE "i94port" IS NULL) AS null_count,
       count(*) FILTER (WHERE "i94port" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'arrdate' AS column_name, count(*) FILTER (WHERE "arrdate" IS NULL) AS null_count,
       count(*) FILTER (WHERE "arrdate" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94mode' AS column_name, count(*) FILTER (WHERE "i94mode" IS NULL) AS null_count,
       count(*) FILTER (WHERE "i94mode" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94addr' AS column_name, count(*) FILTER (WHERE "i94addr" IS NULL) AS null_count,
       count(*) FILTER (WHERE "i94addr" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'depdate' AS column_name, count(*) FILTER (WHERE "depdate" IS NULL) AS null_count,
       count(*) FILTER (WHERE "depdate" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94bir' AS column_name, count(*) FILTER (WHERE "i94bir" IS NULL) AS null_count,
       count(*) FILTER (WHERE "i94bir" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94visa' AS column_name, count(*) FILTER (WHERE "i94visa" IS NULL) AS null_count,
       count(*) FILTER (WHERE "i94visa" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'count' AS column_name, count(*) FILTER (WHERE "count" IS NULL) AS null_count,
       count(*) FILTER (WHERE "count" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'dtadfile' AS column_name, count(*) FILTER (WHERE "dtadfile" IS NULL) AS null_count,
       count(*) FILTER (WHERE "dtadfile" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'visapost' AS column_name, count(*) FILTER (WHERE "visapost" IS NULL) AS null_count,
       count(*) FILTER (WHERE "visapost" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'occup' AS column_name, count(*) FILTER (WHERE "occup" IS NULL) AS null_count,
       count(*) FILTER (WHERE "occup" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepa' AS column_name, count(*) FILTER (WHERE "entdepa" IS NULL) AS null_count,
       count(*) FILTER (WHERE "entdepa" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepd' AS column_name, count(*) FILTER (WHERE "entdepd" IS NULL) AS null_count,
       count(*) FILTER (WHERE "entdepd" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepu' AS column_name, count(*) FILTER (WHERE "entdepu" IS NULL) AS null_count,
       count(*) FILTER (WHERE "entdepu" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'matflag' AS column_name, count(*) FILTER (WHERE "matflag" IS NULL) AS null_count,
       count(*) FILTER (WHERE "matflag" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'biryear' AS column_name, count(*) FILTER (WHERE "biryear" IS NULL) AS null_count,
       count(*) FILTER (WHERE "biryear" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'dtaddto' AS column_name, count(*) FILTER (WHERE "dtaddto" IS NULL) AS null_count,
       count(*) FILTER (WHERE "dtaddto" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE "gender" IS NULL) AS null_count,
       count(*) FILTER (WHERE "gender" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'insnum' AS column_name, count(*) FILTER (WHERE "insnum" IS NULL) AS null_count,
       count(*) FILTER (WHERE "insnum" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'airline' AS column_name, count(*) FILTER (WHERE "airline" IS NULL) AS null_count,
       count(*) FILTER (WHERE "airline" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'admnum' AS column_name, count(*) FILTER (WHERE "admnum" IS NULL) AS null_count,
       count(*) FILTER (WHERE "admnum" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'fltno' AS column_name, count(*) FILTER (WHERE "fltno" IS NULL) AS null_count,
       count(*) FILTER (WHERE "fltno" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'visatype' AS column_name, count(*) FILTER (WHERE "visatype" IS NULL) AS null_count,
       count(*) FILTER (WHERE "visatype" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "cicid" IS NULL AND "i94yr" IS NULL AND "i94mon" IS NULL AND "i94cit" IS NULL AND "i94res" IS NULL AND "i94port" IS NULL AND "arrdate" IS NULL AND "i94mode" IS NULL AND "i94addr" IS NULL AND "depdate" IS NULL AND "i94bir" IS NULL AND "i94visa" IS NULL AND "count" IS NULL AND "dtadfile" IS NULL AND "visapost" IS NULL AND "occup" IS NULL AND "entdepa" IS NULL AND "entdepd" IS NULL AND "entdepu" IS NULL AND "matflag" IS NULL AND "biryear" IS NULL AND "dtaddto" IS NULL AND "gender" IS NULL AND "insnum" IS NULL AND "airline" IS NULL AND "admnum" IS NULL AND "fltno" IS NULL AND "visatype" IS NULL) AS all_null_rows
FROM arrivals
UNION ALL
SELECT 'temperatures' AS table_name, 'dt' AS column_name, count(*) FILTER (WHERE "dt" IS NULL) AS null_count,
       count(*) FILTER (WHERE "dt" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "dt" IS NULL AND "AverageTemperature" IS NULL AND "AverageTemperatureUncertainty" IS NULL AND "City" IS NULL AND "Country" IS NULL AND "Latitude" IS NULL AND "Longitude" IS NULL) AS all_null_rows
FROM temperatures
UNION ALL
SELECT 'temperatures' AS table_name, 'AverageTemperature' AS column_name, count(*) FILTER (WHERE "AverageTemperature" IS NULL) AS null_count,
       count(*) FILTER (WHERE "AverageTemperature" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "dt" IS NULL AND "AverageTemperature" IS NULL AND "AverageTemperatureUncertainty" IS NULL AND "City" IS NULL AND "Country" IS NULL AND "Latitude" IS NULL AND "Longitude" IS NULL) AS all_null_rows
FROM temperatures
UNION ALL
SELECT 'temperatures' AS table_name, 'AverageTemperatureUncertainty' AS column_name, count(*) FILTER (WHERE "AverageTemperatureUncertainty" IS NULL) AS null_count,
       count(*) FILTER (WHERE "AverageTemperatureUncertainty" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "dt" IS NULL AND "AverageTemperature" IS NULL AND "AverageTemperatureUncertainty" IS NULL AND "City" IS NULL AND "Country" IS NULL AND "Latitude" IS NULL AND "Longitude" IS NULL) AS all_null_rows
FROM temperatures
UNION ALL
SELECT 'temperatures' AS table_name, 'City' AS column_name, count(*) FILTER (WHERE "City" IS NULL) AS null_count,
       count(*) FILTER (WHERE "City" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "dt" IS NULL AND "AverageTemperature" IS NULL AND "AverageTemperatureUncertainty" IS NULL AND "City" IS NULL AND "Country" IS NULL AND "Latitude" IS NULL AND "Longitude" IS NULL) AS all_null_rows
FROM temperatures
UNION ALL
SELECT 'temperatures' AS table_name, 'Country' AS column_name, count(*) FILTER (WHERE "Country" IS NULL) AS null_count,
       count(*) FILTER (WHERE "Country" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "dt" IS NULL AND "AverageTemperature" IS NULL AND "AverageTemperatureUncertainty" IS NULL AND "City" IS NULL AND "Country" IS NULL AND "Latitude" IS NULL AND "Longitude" IS NULL) AS all_null_rows
FROM temperatures
UNION ALL
SELECT 'temperatures' AS table_name, 'Latitude' AS column_name, count(*) FILTER (WHERE "Latitude" IS NULL) AS null_count,
       count(*) FILTER (WHERE "Latitude" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "dt" IS NULL AND "AverageTemperature" IS NULL AND "AverageTemperatureUncertainty" IS NULL AND "City" IS NULL AND "Country" IS NULL AND "Latitude" IS NULL AND "Longitude" IS NULL) AS all_null_rows
FROM temperatures
UNION ALL
SELECT 'temperatures' AS table_name, 'Longitude' AS column_name, count(*) FILTER (WHERE "Longitude" IS NULL) AS null_count,
       count(*) FILTER (WHERE "Longitude" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "dt" IS NULL AND "AverageTemperature" IS NULL AND "AverageTemperatureUncertainty" IS NULL AND "City" IS NULL AND "Country" IS NULL AND "Latitude" IS NULL AND "Longitude" IS NULL) AS all_null_rows
FROM temperatures
UNION ALL
SELECT 'demographics' AS table_name, 'City' AS column_name, count(*) FILTER (WHERE "City" IS NULL) AS null_count,
       count(*) FILTER (WHERE "City" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "City" IS NULL AND "State" IS NULL AND "MedianAge" IS NULL AND "MalePopulation" IS NULL AND "FemalePopulation" IS NULL AND "TotalPopulation" IS NULL AND "NumberOfVeterans" IS NULL AND "ForeignBorn" IS NULL AND "AverageHouseholdSize" IS NULL AND "StateCode" IS NULL AND "Race" IS NULL AND "RaceCount" IS NULL) AS all_null_rows
FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'State' AS column_name, count(*) FILTER (WHERE "State" IS NULL) AS null_count,
       count(*) FILTER (WHERE "State" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "City" IS NULL AND "State" IS NULL AND "MedianAge" IS NULL AND "MalePopulation" IS NULL AND "FemalePopulation" IS NULL AND "TotalPopulation" IS NULL AND "NumberOfVeterans" IS NULL AND "ForeignBorn" IS NULL AND "AverageHouseholdSize" IS NULL AND "StateCode" IS NULL AND "Race" IS NULL AND "RaceCount" IS NULL) AS all_null_rows
FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'MedianAge' AS column_name, count(*) FILTER (WHERE "MedianAge" IS NULL) AS null_count,
       count(*) FILTER (WHERE "MedianAge" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "City" IS NULL AND "State" IS NULL AND "MedianAge" IS NULL AND "MalePopulation" IS NULL AND "FemalePopulation" IS NULL AND "TotalPopulation" IS NULL AND "NumberOfVeterans" IS NULL AND "ForeignBorn" IS NULL AND "AverageHouseholdSize" IS NULL AND "StateCode" IS NULL AND "Race" IS NULL AND "RaceCount" IS NULL) AS all_null_rows
FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'MalePopulation' AS column_name, count(*) FILTER (WHERE "MalePopulation" IS NULL) AS null_count,
       count(*) FILTER (WHERE "MalePopulation" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "City" IS NULL AND "State" IS NULL AND "MedianAge" IS NULL AND "MalePopulation" IS NULL AND "FemalePopulation" IS NULL AND "TotalPopulation" IS NULL AND "NumberOfVeterans" IS NULL AND "ForeignBorn" IS NULL AND "AverageHouseholdSize" IS NULL AND "StateCode" IS NULL AND "Race" IS NULL AND "RaceCount" IS NULL) AS all_null_rows
FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'FemalePopulation' AS column_name, count(*) FILTER (WHERE "FemalePopulation" IS NULL) AS null_count,
       count(*) FILTER (WHERE "FemalePopulation" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "City" IS NULL AND "State" IS NULL AND "MedianAge" IS NULL AND "MalePopulation" IS NULL AND "FemalePopulation" IS NULL AND "TotalPopulation" IS NULL AND "NumberOfVeterans" IS NULL AND "ForeignBorn" IS NULL AND "AverageHouseholdSize" IS NULL AND "StateCode" IS NULL AND "Race" IS NULL AND "RaceCount" IS NULL) AS all_null_rows
FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'TotalPopulation' AS column_name, count(*) FILTER (WHERE "TotalPopulation" IS NULL) AS null_count,
       count(*) FILTER (WHERE "TotalPopulation" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "City" IS NULL AND "State" IS NULL AND "MedianAge" IS NULL AND "MalePopulation" IS NULL AND "FemalePopulation" IS NULL AND "TotalPopulation" IS NULL AND "NumberOfVeterans" IS NULL AND "ForeignBorn" IS NULL AND "AverageHouseholdSize" IS NULL AND "StateCode" IS NULL AND "Race" IS NULL AND "RaceCount" IS NULL) AS all_null_rows
FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'NumberOfVeterans' AS column_name, count(*) FILTER (WHERE "NumberOfVeterans" IS NULL) AS null_count,
       count(*) FILTER (WHERE "NumberOfVeterans" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "City" IS NULL AND "State" IS NULL AND "MedianAge" IS NULL AND "MalePopulation" IS NULL AND "FemalePopulation" IS NULL AND "TotalPopulation" IS NULL AND "NumberOfVeterans" IS NULL AND "ForeignBorn" IS NULL AND "AverageHouseholdSize" IS NULL AND "StateCode" IS NULL AND "Race" IS NULL AND "RaceCount" IS NULL) AS all_null_rows
FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'ForeignBorn' AS column_name, count(*) FILTER (WHERE "ForeignBorn" IS NULL) AS null_count,
       count(*) FILTER (WHERE "ForeignBorn" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "City" IS NULL AND "State" IS NULL AND "MedianAge" IS NULL AND "MalePopulation" IS NULL AND "FemalePopulation" IS NULL AND "TotalPopulation" IS NULL AND "NumberOfVeterans" IS NULL AND "ForeignBorn" IS NULL AND "AverageHouseholdSize" IS NULL AND "StateCode" IS NULL AND "Race" IS NULL AND "RaceCount" IS NULL) AS all_null_rows
FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'AverageHouseholdSize' AS column_name, count(*) FILTER (WHERE "AverageHouseholdSize" IS NULL) AS null_count,
       count(*) FILTER (WHERE "AverageHouseholdSize" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "City" IS NULL AND "State" IS NULL AND "MedianAge" IS NULL AND "MalePopulation" IS NULL AND "FemalePopulation" IS NULL AND "TotalPopulation" IS NULL AND "NumberOfVeterans" IS NULL AND "ForeignBorn" IS NULL AND "AverageHouseholdSize" IS NULL AND "StateCode" IS NULL AND "Race" IS NULL AND "RaceCount" IS NULL) AS all_null_rows
FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'StateCode' AS column_name, count(*) FILTER (WHERE "StateCode" IS NULL) AS null_count,
       count(*) FILTER (WHERE "StateCode" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "City" IS NULL AND "State" IS NULL AND "MedianAge" IS NULL AND "MalePopulation" IS NULL AND "FemalePopulation" IS NULL AND "TotalPopulation" IS NULL AND "NumberOfVeterans" IS NULL AND "ForeignBorn" IS NULL AND "AverageHouseholdSize" IS NULL AND "StateCode" IS NULL AND "Race" IS NULL AND "RaceCount" IS NULL) AS all_null_rows
FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'Race' AS column_name, count(*) FILTER (WHERE "Race" IS NULL) AS null_count,
       count(*) FILTER (WHERE "Race" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "City" IS NULL AND "State" IS NULL AND "MedianAge" IS NULL AND "MalePopulation" IS NULL AND "FemalePopulation" IS NULL AND "TotalPopulation" IS NULL AND "NumberOfVeterans" IS NULL AND "ForeignBorn" IS NULL AND "AverageHouseholdSize" IS NULL AND "StateCode" IS NULL AND "Race" IS NULL AND "RaceCount" IS NULL) AS all_null_rows
FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'RaceCount' AS column_name, count(*) FILTER (WHERE "RaceCount" IS NULL) AS null_count,
       count(*) FILTER (WHERE "RaceCount" IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE "City" IS NULL AND "State" IS NULL AND "MedianAge" IS NULL AND "MalePopulation" IS NULL AND "FemalePopulation" IS NULL AND "TotalPopulation" IS NULL AND "NumberOfVeterans" IS NULL AND "ForeignBorn" IS NULL AND "AverageHouseholdSize" IS NULL AND "StateCode" IS NULL AND "Race" IS NULL AND "RaceCount" IS NULL) AS all_null_rows
FROM demographics
