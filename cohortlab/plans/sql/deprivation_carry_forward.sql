SELECT district_id, y AS year, score, quintile
FROM (
    SELECT district_id, year AS y, score, quintile FROM deprivation WHERE year BETWEEN 2011 AND 2021
    UNION ALL
    SELECT district_id, 2022 AS y, score, quintile FROM deprivation WHERE year = 2021
    UNION ALL
    SELECT district_id, 2023 AS y, score, quintile FROM deprivation WHERE year = 2021
) AS panel
WHERE y BETWEEN 2013 AND 2023
