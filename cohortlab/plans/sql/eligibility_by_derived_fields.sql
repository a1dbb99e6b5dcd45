WITH candidates AS (
    SELECT *, CAST(year(diagnosis_date) AS INTEGER) AS derived_year, CAST(round_even(age, 0) AS INTEGER) AS derived_age,
           CASE WHEN regexp_full_match(left(district_code, 2), '[0-9]+') THEN CAST(left(district_code, 2) AS INTEGER) END AS derived_state
    FROM tumors
    WHERE icd10 IN ('c50.0', 'c50.1', 'c50.2', 'c50.3', 'c50.4', 'c50.5', 'c50.6')
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY diagnosis_date ASC NULLS FIRST, tumor_id ASC) = 1
), judged AS (
    SELECT patient_id, tumor_id,
           CAST(coalesce(state BETWEEN 1 AND 16 AND diagnosis_year BETWEEN 2020 AND 2022 AND age >= 18 AND age < 100, false) AS INTEGER) AS supplied,
           CAST(coalesce(derived_state BETWEEN 1 AND 16 AND derived_year BETWEEN 2020 AND 2022
                         AND derived_age BETWEEN 18 AND 99, false) AS INTEGER) AS derived,
           derived_year, derived_age, derived_state
    FROM candidates
)
SELECT * FROM judged WHERE supplied = 1 OR derived = 1
