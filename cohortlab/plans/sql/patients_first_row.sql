SELECT patient_id, sex, deceased, vital_date, row_seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY row_seq) AS rn
    FROM patients
) AS p
WHERE rn = 1
