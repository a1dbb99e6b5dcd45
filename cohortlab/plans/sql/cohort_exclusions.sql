SELECT patient_id, tumor_id, district_id, diagnosis_year, state, age_rounded, stage, ses_group, rt
FROM exclusions_full
