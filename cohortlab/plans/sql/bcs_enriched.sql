-- BCS cohort with radiotherapy, follow-up, clinical recodes and socioeconomic group.
SELECT b.patient_id, b.tumor_id, b.district_id, b.diagnosis_year, b.state, v.deceased, b.bcs_day, b.sequence,
       r.rt, r.rt_day, f.fu_days, f.status, c.age_rounded, c.age_group, c.stage, c.histology, c.grade, c.nodes,
       g.region, g.east, s.ses_group
FROM bcs_full AS b
JOIN first_radiotherapy AS r ON r.tumor_id = b.tumor_id
JOIN follow_up_status AS f ON f.tumor_id = b.tumor_id
JOIN tumor_recodes AS c ON c.tumor_id = b.tumor_id
JOIN tumor_region AS g ON g.tumor_id = b.tumor_id
LEFT JOIN vital_status AS v ON v.patient_id = b.patient_id
LEFT JOIN ses_group_panel AS s ON s.district_id = b.district_id AND s.year = b.diagnosis_year
