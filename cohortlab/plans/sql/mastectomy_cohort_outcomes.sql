SELECT o.patient_id, o.tumor_id, o.surgery, o.surgery_day,
       CASE WHEN r.rt_day IS NULL THEN 0 ELSE 1 END AS rt, r.rt_day,
       CASE WHEN o.fu <= 731 AND o.death_date <= DATE '2023-12-31' THEN 1 ELSE 0 END AS status,
       CAST(least(o.fu, 731) AS INTEGER) AS fu_days
FROM (
    SELECT e.patient_id, e.tumor_id, v.death_date,
           CASE s.sequence WHEN 'bet' THEN 'breast-conserving' ELSE 'mastectomy first' END AS surgery,
           CASE s.sequence WHEN 'bet' THEN s.bcs_day ELSE s.mast_day END AS surgery_day,
           coalesce(least(v.death_date, DATE '2023-12-31'), DATE '2023-12-31') - e.diagnosis_date AS fu
    FROM eligible_clinical AS e
    JOIN treatment_sequence AS s ON s.tumor_id = e.tumor_id AND s.sequence IN ('bet', 'mast', 'mast+bet')
    LEFT JOIN vital_status AS v ON v.patient_id = e.patient_id
) AS o
LEFT JOIN (
    SELECT x.tumor_id, min(CAST(x.start_date - e.diagnosis_date AS INTEGER)) AS rt_day
    FROM radiation AS x
    JOIN eligible_clinical AS e ON e.tumor_id = x.tumor_id
    WHERE x.start_date - e.diagnosis_date BETWEEN 0 AND 365
    GROUP BY x.tumor_id
) AS r ON r.tumor_id = o.tumor_id
WHERE o.fu >= 366
