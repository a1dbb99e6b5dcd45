-- BCS-only cohort with the raw clinical columns.
SELECT e.*, s.bcs_day, s.sequence
FROM eligible_clinical AS e
JOIN treatment_sequence AS s ON s.tumor_id = e.tumor_id
WHERE s.sequence = 'bet'
