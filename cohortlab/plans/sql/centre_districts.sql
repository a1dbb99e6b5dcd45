SELECT DISTINCT p.district_id
FROM centres AS c
JOIN postcode_district AS p ON p.postcode = c.postcode
WHERE p.district_id IS NOT NULL
