SELECT patient_id, tumor_id, diagnosis_date, diagnosis_year, age, state, district_id, bcs_day
FROM bcs_full
