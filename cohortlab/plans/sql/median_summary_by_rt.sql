WITH long AS (
    SELECT CAST(rt AS VARCHAR) AS g, variable, value
    FROM (
        SELECT rt, CAST(bcs_day AS DOUBLE) AS bcs_day, CAST(age_rounded AS DOUBLE) AS age_rounded,
               CAST(fu_days AS DOUBLE) AS fu_days, mastectomy_rate, mortality_female
        FROM analytic_cohort
    ) AS c
    UNPIVOT INCLUDE NULLS (value FOR variable IN (bcs_day, age_rounded, fu_days, mastectomy_rate, mortality_female))
), grouped AS (
    SELECT g AS grp, variable, value FROM long
    UNION ALL SELECT 'Overall', variable, value FROM long
)
SELECT variable, grp, count(value) AS n,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
FROM grouped
GROUP BY variable, grp
