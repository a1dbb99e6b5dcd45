SELECT procedure_id, surgery_id,
       max(mast) AS mast_m,
       CASE WHEN max(mast) = 1 THEN 0 ELSE max(bcs) END AS bcs_m
FROM procedure_flags
GROUP BY procedure_id, surgery_id
HAVING max(mast) = 1 OR max(bcs) = 1
