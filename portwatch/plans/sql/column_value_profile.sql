-- Non-NULL and distinct values of every input column.
SELECT 'arrivals' AS table_name, 'cicid' AS column_name, count("cicid") AS non_null, count(DISTINCT "cicid") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94yr' AS column_name, count("i94yr") AS non_null, count(DISTINCT "i94yr") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94mon' AS column_name, count("i94mon") AS non_null, count(DISTINCT "i94mon") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94cit' AS column_name, count("i94cit") AS non_null, count(DISTINCT "i94cit") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94res' AS column_name, count("i94res") AS non_null, count(DISTINCT "i94res") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94port' AS column_name, count("i94port") AS non_null, count(DISTINCT "i94port") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'arrdate' AS column_name, count("arrdate") AS non_null, count(DISTINCT "arrdate") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94mode' AS column_name, count("i94mode") AS non_null, count(DISTINCT "i94mode") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94addr' AS column_name, count("i94addr") AS non_null, count(DISTINCT "i94addr") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'depdate' AS column_name, count("depdate") AS non_null, count(DISTINCT "depdate") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94bir' AS column_name, count("i94bir") AS non_null, count(DISTINCT "i94bir") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94visa' AS column_name, count("i94visa") AS non_null, count(DISTINCT "i94visa") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'count' AS column_name, count("count") AS non_null, count(DISTINCT "count") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'dtadfile' AS column_name, count("dtadfile") AS non_null, count(DISTINCT "dtadfile") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'visapost' AS column_name, count("visapost") AS non_null, count(DISTINCT "visapost") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'occup' AS column_name, count("occup") AS non_null, count(DISTINCT "occup") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepa' AS column_name, count("entdepa") AS non_null, count(DISTINCT "entdepa") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepd' AS column_name, count("entdepd") AS non_null, count(DISTINCT "entdepd") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepu' AS column_name, count("entdepu") AS non_null, count(DISTINCT "entdepu") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'matflag' AS column_name, count("matflag") AS non_null, count(DISTINCT "matflag") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'biryear' AS column_name, count("biryear") AS non_null, count(DISTINCT "biryear") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'dtaddto' AS column_name, count("dtaddto") AS non_null, count(DISTINCT "dtaddto") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'gender' AS column_name, count("gender") AS non_null, count(DISTINCT "gender") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'insnum' AS column_name, count("insnum") AS non_null, count(DISTINCT "insnum") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'airline' AS column_name, count("airline") AS non_null, count(DISTINCT "airline") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'admnum' AS column_name, count("admnum") AS non_null, count(DISTINCT "admnum") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'fltno' AS column_name, count("fltno") AS non_null, count(DISTINCT "fltno") AS distinct_values FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'visatype' AS column_name, count("visatype") AS non_null, count(DISTINCT "visatype") AS distinct_values FROM arrivals
UNION ALL
SELECT 'temperatures' AS table_name, 'dt' AS column_name, count("dt") AS non_null, count(DISTINCT "dt") AS distinct_values FROM temperatures
UNION ALL
SELECT 'temperatures' AS table_name, 'AverageTemperature' AS column_name, count("AverageTemperature") AS non_null, count(DISTINCT "AverageTemperature") AS distinct_values FROM temperatures
UNION ALL
SELECT 'temperatures' AS table_name, 'AverageTemperatureUncertainty' AS column_name, count("AverageTemperatureUncertainty") AS non_null, count(DISTINCT "AverageTemperatureUncertainty") AS distinct_values FROM temperatures
UNION ALL
SELECT 'temperatures' AS table_name, 'City' AS column_name, count("City") AS non_null, count(DISTINCT "City") AS distinct_values FROM temperatures
UNION ALL
SELECT 'temperatures' AS table_name, 'Country' AS column_name, count("Country") AS non_null, count(DISTINCT "Country") AS distinct_values FROM temperatures
UNION ALL
SELECT 'temperatures' AS table_name, 'Latitude' AS column_name, count("Latitude") AS non_null, count(DISTINCT "Latitude") AS distinct_values FROM temperatures
UNION ALL
SELECT 'temperatures' AS table_name, 'Longitude' AS column_name, count("Longitude") AS non_null, count(DISTINCT "Longitude") AS distinct_values FROM temperatures
UNION ALL
SELECT 'demographics' AS table_name, 'City' AS column_name, count("City") AS non_null, count(DISTINCT "City") AS distinct_values FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'State' AS column_name, count("State") AS non_null, count(DISTINCT "State") AS distinct_values FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'MedianAge' AS column_name, count("MedianAge") AS non_null, count(DISTINCT "MedianAge") AS distinct_values FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'MalePopulation' AS column_name, count("MalePopulation") AS non_null, count(DISTINCT "MalePopulation") AS distinct_values FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'FemalePopulation' AS column_name, count("FemalePopulation") AS non_null, count(DISTINCT "FemalePopulation") AS distinct_values FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'TotalPopulation' AS column_name, count("TotalPopulation") AS non_null, count(DISTINCT "TotalPopulation") AS distinct_values FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'NumberOfVeterans' AS column_name, count("NumberOfVeterans") AS non_null, count(DISTINCT "NumberOfVeterans") AS distinct_values FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'ForeignBorn' AS column_name, count("ForeignBorn") AS non_null, count(DISTINCT "ForeignBorn") AS distinct_values FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'AverageHouseholdSize' AS column_name, count("AverageHouseholdSize") AS non_null, count(DISTINCT "AverageHouseholdSize") AS distinct_values FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'StateCode' AS column_name, count("StateCode") AS non_null, count(DISTINCT "StateCode") AS distinct_values FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'Race' AS column_name, count("Race") AS non_null, count(DISTINCT "Race") AS distinct_values FROM demographics
UNION ALL
SELECT 'demographics' AS table_name, 'RaceCount' AS column_name, count("RaceCount") AS non_null, count(DISTINCT "RaceCount") AS distinct_values FROM demographics
UNION ALL
SELECT 'port_codes' AS table_name, 'city_cd' AS column_name, count("city_cd") AS non_null, count(DISTINCT "city_cd") AS distinct_values FROM port_codes
UNION ALL
SELECT 'port_codes' AS table_name, 'city_name' AS column_name, count("city_name") AS non_null, count(DISTINCT "city_name") AS distinct_values FROM port_codes
UNION ALL
SELECT 'port_codes' AS table_name, 'state_cd' AS column_name, count("state_cd") AS non_null, count(DISTINCT "state_cd") AS distinct_values FROM port_codes
UNION ALL
SELECT 'country_codes' AS table_name, 'country_cd' AS column_name, count("country_cd") AS non_null, count(DISTINCT "country_cd") AS distinct_values FROM country_codes
UNION ALL
SELECT 'country_codes' AS table_name, 'country_name' AS column_name, count("country_name") AS non_null, count(DISTINCT "country_name") AS distinct_values FROM country_codes
UNION ALL
SELECT 'state_codes' AS table_name, 'state_cd' AS column_name, count("state_cd") AS non_null, count(DISTINCT "state_cd") AS distinct_values FROM state_codes
UNION ALL
SELECT 'state_codes' AS table_name, 'state_name' AS column_name, count("state_name") AS non_null, count(DISTINCT "state_name") AS distinct_values FROM state_codes
UNION ALL
SELECT 'visa_codes' AS table_name, 'visa_cd' AS column_name, count("visa_cd") AS non_null, count(DISTINCT "visa_cd") AS distinct_values FROM visa_codes
UNION ALL
SELECT 'visa_codes' AS table_name, 'visa_desc' AS column_name, count("visa_desc") AS non_null, count(DISTINCT "visa_desc") AS distinct_values FROM visa_codes
