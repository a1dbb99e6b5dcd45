SELECT e.patient_id, e.tumor_id, e.district_id, e.diagnosis_year,
       CASE WHEN s.sequence IN ('mast', 'mast+bet') THEN 1 ELSE 0 END AS mast
FROM eligible_clinical AS e
LEFT JOIN vital_status AS v ON v.patient_id = e.patient_id
LEFT JOIN treatment_sequence AS s ON s.tumor_id = e.tumor_id
WHERE coalesce(least(v.death_date, DATE '2023-12-31'), DATE '2023-12-31') - e.diagnosis_date >= 366
