WITH declared(variable, level, rank) AS (
    VALUES ('age_group', '50-54', 1), ('age_group', '18-39', 2), ('age_group', '40-44', 3), ('age_group', '45-49', 4),
           ('age_group', '55-59', 5), ('age_group', '60-64', 6), ('age_group', '65-69', 7), ('age_group', '70-74', 8),
           ('age_group', '75-79', 9), ('age_group', '80+', 10),
           ('stage', 'IA', 1), ('stage', 'IB', 2), ('stage', 'IIA', 3),
           ('histology', 'ductal', 1), ('histology', 'lobular', 2), ('histology', 'mucous', 3), ('histology', 'other', 4),
           ('grade', 'well/moderately', 1), ('grade', 'poorly', 2), ('grade', 'unknown', 3),
           ('nodes', 'not affected', 1), ('nodes', 'affected', 2),
           ('ses_group', 'middle', 1), ('ses_group', 'low', 2), ('ses_group', 'high', 3),
           ('centre', 'none', 1), ('centre', 'central district', 2), ('centre', 'peripheral district', 3),
           ('east', 'no', 1), ('east', 'yes', 2)
), seen AS (
    SELECT DISTINCT variable, level
    FROM (SELECT age_group, stage, histology, grade, nodes, ses_group, centre, east FROM analytic_cohort) AS c
    UNPIVOT (level FOR variable IN (age_group, stage, histology, grade, nodes, ses_group, centre, east))
)
SELECT s.variable, s.level,
       CAST(row_number() OVER (PARTITION BY s.variable ORDER BY d.rank) - 1 AS INTEGER) AS position
FROM seen AS s
JOIN declared AS d ON d.variable = s.variable AND d.level = s.level
