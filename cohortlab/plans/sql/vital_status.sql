-- Death date per patient from the authoritative row.
SELECT patient_id, deceased, CASE WHEN deceased = 'j' THEN vital_date END AS death_date
FROM patients_first_row
