SELECT DISTINCT
  d.City AS city,
  d.StateCode AS state_cd,
  d.MedianAge AS median_age,
  d.MalePopulation AS male_pop,
  d.FemalePopulation AS female_pop,
  d.TotalPopulation AS total_pop,
  d.ForeignBorn AS foreign_born_pop,
  d.AverageHouseholdSize AS avg_hh_size,
  t.avg_temperature
FROM demographics d
LEFT JOIN {{city_temperature}} t ON d.City = t.t_city
