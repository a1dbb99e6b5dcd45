SELECT 'indicators' AS lookup, district_id, CAST(NULL AS INTEGER) AS year, count(*) AS rows
FROM indicators_parsed GROUP BY district_id HAVING count(*) > 1
UNION ALL
SELECT 'district_types' AS lookup, district_id, CAST(NULL AS INTEGER) AS year, count(*) AS rows
FROM district_types_clean GROUP BY district_id HAVING count(*) > 1
UNION ALL
SELECT 'deprivation' AS lookup, district_id, year, count(*) AS rows
FROM deprivation_carry_forward GROUP BY district_id, year HAVING count(*) > 1
