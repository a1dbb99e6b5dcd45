SELECT district_id, count(*) AS cases, sum(rt)::BIGINT AS treated, sum(rt) / count(*) AS share
FROM exclusions_full
GROUP BY district_id
HAVING count(*) >= 30
