-- First site-eligible tumour per patient within the study limits, with raw clinical columns.
SELECT * EXCLUDE (rn)
FROM (
    SELECT tumor_id, patient_id, diagnosis_date, diagnosis_year, age, state,
           CASE WHEN regexp_full_match(district_code, '[0-9]+') THEN TRY_CAST(district_code AS INTEGER) END AS district_id,
           t_p, t_c, n_p, n_c, m_p, m_c, grading, morphology, laterality, tumor_order,
           row_number() OVER (PARTITION BY patient_id ORDER BY diagnosis_date ASC NULLS FIRST, tumor_id ASC) AS rn
    FROM tumors
    WHERE icd10 IN ('c50.0', 'c50.1', 'c50.2', 'c50.3', 'c50.4', 'c50.5', 'c50.6')
) AS first_tumour
WHERE rn = 1
  AND state BETWEEN 1 AND 16
  AND diagnosis_year BETWEEN 2020 AND 2022
  AND age >= 18 AND age < 100
