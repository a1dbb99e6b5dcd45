SELECT s.tumor_id, s.surgery_id, o.procedure_id,
       CAST(s.surgery_date - e.diagnosis_date AS INTEGER) AS days, o.mast_m, o.bcs_m
FROM eligible_clinical AS e
JOIN surgeries AS s ON s.tumor_id = e.tumor_id
JOIN operation_flags AS o ON o.surgery_id = s.surgery_id
WHERE s.surgery_date - e.diagnosis_date BETWEEN 0 AND 182
