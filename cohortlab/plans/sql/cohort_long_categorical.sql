-- Analytic cohort as (group, variable, level) rows for the categorical variables.
SELECT CAST(rt AS VARCHAR) AS g, variable, level
FROM (
    SELECT rt,
           CAST(diagnosis_year AS VARCHAR) AS diagnosis_year, deceased,
           age_group, stage, histology, grade, nodes, sequence, ses_group, centre, east
    FROM analytic_cohort
) AS c
UNPIVOT INCLUDE NULLS (level FOR variable IN (diagnosis_year, deceased, age_group, stage, histology, grade,
                                              nodes, sequence, ses_group, centre, east))
