SELECT patient_id, tumor_id, diagnosis_date, diagnosis_year, age, state, district_id
FROM eligible_clinical
