SELECT postcode, district_id
FROM (
    SELECT postcode, district_id, row_number() OVER (PARTITION BY postcode ORDER BY row_seq) AS rn
    FROM postcodes
) AS p
WHERE rn = 1
