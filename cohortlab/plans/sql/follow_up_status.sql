SELECT tumor_id, patient_id, death_date,
       CASE WHEN fu > 731 THEN 0
            WHEN death_date IS NOT NULL AND death_date <= DATE '2023-12-31' THEN 1
            ELSE 0 END AS status,
       CAST(CASE WHEN fu < 366 THEN NULL WHEN fu > 731 THEN 731 ELSE fu END AS INTEGER) AS fu_days
FROM (
    SELECT b.tumor_id, b.patient_id, v.death_date,
           coalesce(least(v.death_date, DATE '2023-12-31'), DATE '2023-12-31') - b.diagnosis_date AS fu
    FROM bcs_full AS b
    LEFT JOIN vital_status AS v ON v.patient_id = b.patient_id
) AS f
