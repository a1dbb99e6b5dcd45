SELECT b.tumor_id, r.rt_day, CASE WHEN r.rt_day IS NOT NULL THEN 1 ELSE 0 END AS rt
FROM bcs_full AS b
LEFT JOIN (
    SELECT x.tumor_id, min(CAST(x.start_date - c.diagnosis_date AS INTEGER)) AS rt_day
    FROM radiation AS x
    JOIN bcs_full AS c ON c.tumor_id = x.tumor_id
    WHERE x.start_date - c.diagnosis_date BETWEEN 0 AND 365
    GROUP BY x.tumor_id
) AS r ON r.tumor_id = b.tumor_id
