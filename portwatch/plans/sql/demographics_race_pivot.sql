SELECT City AS city, StateCode AS state_cd,
       sum(CASE WHEN Race = 'White' THEN TRY_CAST(RaceCount AS BIGINT) END) AS white,
       sum(CASE WHEN Race = 'Hispanic or Latino' THEN TRY_CAST(RaceCount AS BIGINT) END) AS hispanic_or_latino,
       sum(CASE WHEN Race = 'Black or African-American' THEN TRY_CAST(RaceCount AS BIGINT) END) AS black,
       sum(CASE WHEN Race = 'Asian' THEN TRY_CAST(RaceCount AS BIGINT) END) AS asian,
       sum(CASE WHEN Race = 'American Indian and Alaska Native' THEN TRY_CAST(RaceCount AS BIGINT) END) AS native
FROM (SELECT DISTINCT * FROM demographics) d
GROUP BY City, StateCode
