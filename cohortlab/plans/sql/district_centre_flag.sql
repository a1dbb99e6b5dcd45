SELECT i.district_id, CASE WHEN c.district_id IS NOT NULL THEN 1 ELSE 0 END AS has_centre
FROM indicators AS i
LEFT JOIN centre_districts AS c ON c.district_id = i.district_id
