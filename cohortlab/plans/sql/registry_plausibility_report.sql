WITH problems AS (
    SELECT 'tumors' AS table_name, unnest(['no patient', 'no date', 'no district', 'site spelling']) AS problem,
           unnest([patient_id NOT IN (SELECT patient_id FROM patients), diagnosis_date IS NULL,
                   NOT coalesce(regexp_full_match(district_code, '[0-9]+')
                       AND TRY_CAST(district_code AS INTEGER) IN (SELECT district_id FROM indicators), false),
                   NOT regexp_full_match(icd10, 'c50[.][0-6]')
                       AND regexp_full_match(lower(replace(replace(icd10, ' ', ''), '.', '')), 'c50[0-6]')]) AS found
    FROM tumors
    UNION ALL
    SELECT 'patients', unnest(['no death date', 'repeated']),
           unnest([deceased = 'j' AND vital_date IS NULL, row_number() OVER (PARTITION BY patient_id ORDER BY row_seq) > 1])
    FROM patients
    UNION ALL
    SELECT 'surgeries', unnest(['no tumour', 'no date', 'before diagnosis']),
           unnest([t.tumor_id IS NULL, s.surgery_date IS NULL, s.surgery_date < t.diagnosis_date])
    FROM surgeries AS s LEFT JOIN tumors AS t ON t.tumor_id = s.tumor_id
    UNION ALL
    SELECT 'radiation', unnest(['no tumour', 'no date', 'before diagnosis', 'repeated']),
           unnest([t.tumor_id IS NULL, s.start_date IS NULL, s.start_date < t.diagnosis_date,
                   row_number() OVER (PARTITION BY s.tumor_id, s.start_date) > 1])
    FROM radiation AS s LEFT JOIN tumors AS t ON t.tumor_id = s.tumor_id
    UNION ALL
    SELECT 'procedures', unnest(['no surgery', 'no code', 'repeated']),
           unnest([surgery_id NOT IN (SELECT surgery_id FROM surgeries), code IS NULL,
                   row_number() OVER (PARTITION BY procedure_id, surgery_id, tumor_id, code) > 1])
    FROM procedures
)
SELECT table_name, problem, count(*) AS checked, count(*) FILTER (WHERE found) AS found
FROM problems
GROUP BY table_name, problem
