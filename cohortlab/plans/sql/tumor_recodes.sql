-- Clinical recodes for every tumour: cleaned T, N, M, stage, nodes, grade, age and histology.
SELECT tumor_id, t, n, m,
       CASE WHEN m = '1' THEN 'IV'
            WHEN m = '0' AND n = '3' THEN 'IIIC'
            WHEN m = '0' AND t = 'i' AND n = '0' THEN '0'
            WHEN m = '0' AND t = '1' AND n = '0' THEN 'IA'
            WHEN m = '0' AND t IN ('1', '0') AND n = '1mi' THEN 'IB'
            WHEN m = '0' AND ((t = '2' AND n = '0') OR (t IN ('1', '0') AND n = '1')) THEN 'IIA'
            WHEN m = '0' AND ((t = '3' AND n = '0') OR (t = '2' AND n IN ('1', '1mi'))) THEN 'IIB'
            WHEN m = '0' AND ((t = '3' AND n IN ('1', '1mi', '2')) OR (t IN ('2', '1', '0') AND n = '2')) THEN 'IIIA'
            WHEN m = '0' AND t = '4' AND n IN ('0', '1', '1mi', '2') THEN 'IIIB'
       END AS stage,
       CASE WHEN n = '0' THEN 'not affected' ELSE 'affected' END AS nodes,
       CASE WHEN grading IN ('1', '2', 'L', 'M') THEN 'well/moderately'
            WHEN grading IN ('3', '4', 'H') THEN 'poorly'
            ELSE 'unknown' END AS grade,
       age_rounded,
       CASE WHEN age_rounded IS NULL OR age_rounded <= 0 THEN NULL
            WHEN age_rounded <= 40 THEN '18-39'
            WHEN age_rounded <= 44 THEN '40-44'
            WHEN age_rounded <= 49 THEN '45-49'
            WHEN age_rounded <= 54 THEN '50-54'
            WHEN age_rounded <= 59 THEN '55-59'
            WHEN age_rounded <= 64 THEN '60-64'
            WHEN age_rounded <= 69 THEN '65-69'
            WHEN age_rounded <= 74 THEN '70-74'
            WHEN age_rounded <= 79 THEN '75-79'
            ELSE '80+' END AS age_group,
       CASE WHEN contains(morphology, '8480') THEN 'mucous'
            WHEN contains(morphology, '8520') THEN 'lobular'
            WHEN contains(morphology, '8500') THEN 'ductal'
            ELSE 'other' END AS histology
FROM (
    SELECT tumor_id, grading, morphology,
           CAST(round_even(age, 0) AS INTEGER) AS age_rounded,
           CASE WHEN t0 IN ('a', 'x') THEN NULL ELSE t0 END AS t,
           coalesce(np0, nc0, '0') AS n,
           CASE WHEN m0 IS NULL OR m0 = '9' THEN '0' ELSE m0 END AS m
    FROM (
        SELECT tumor_id, grading, morphology, age,
               CASE WHEN substring(t_p, 1, 1) IS NULL OR substring(t_p, 1, 1) IN ('u', 'x')
                    THEN substring(t_c, 1, 1) ELSE substring(t_p, 1, 1) END AS t0,
               CASE WHEN p1 IN ('u', '(', 'x') THEN NULL ELSE p1 END AS np0,
               CASE WHEN c1 = 'x' THEN NULL ELSE c1 END AS nc0,
               coalesce(CASE WHEN substring(m_p, 1, 1) = 'x' THEN NULL ELSE substring(m_p, 1, 1) END,
                        CASE WHEN substring(m_c, 1, 1) = 'x' THEN NULL ELSE substring(m_c, 1, 1) END) AS m0
        FROM (
            SELECT *,
                   CASE WHEN contains(n_p, 'mi') AND contains(n_p, '1') THEN '1mi' ELSE substring(n_p, 1, 1) END AS p1,
                   CASE WHEN contains(n_c, 'mi') THEN '1mi' ELSE substring(n_c, 1, 1) END AS c1
            FROM tumors
        ) AS raw
    ) AS cleaned
) AS tnm
