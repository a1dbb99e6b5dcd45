WITH counts AS (
    SELECT variable, level,
           count(*) FILTER (WHERE g = '0') AS n0,
           count(*) FILTER (WHERE g = '1') AS n1,
           count(*) AS n
    FROM cohort_long_categorical
    GROUP BY variable, level
), stacked AS (
    SELECT variable, level, '0' AS grp, n0 AS count FROM counts
    UNION ALL SELECT variable, level, '1', n1 FROM counts
    UNION ALL SELECT variable, level, 'Overall', n FROM counts
)
SELECT variable, level, grp, count,
       100.0 * count / sum(count) OVER (PARTITION BY variable, grp) AS percent
FROM stacked
