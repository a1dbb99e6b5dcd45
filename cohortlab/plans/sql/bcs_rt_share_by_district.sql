SELECT b.district_id, count(*) AS cases, sum(r.rt)::BIGINT AS treated, sum(r.rt) / count(*) AS share
FROM bcs_full AS b
JOIN first_radiotherapy AS r ON r.tumor_id = b.tumor_id
WHERE b.district_id IS NOT NULL
GROUP BY b.district_id
HAVING count(*) >= 30
