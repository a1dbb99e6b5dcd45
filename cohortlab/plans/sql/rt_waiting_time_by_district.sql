SELECT district_id, count(*) AS patients, count(wait) AS started,
       quantile_cont(wait, 0.5) AS median, quantile_cont(wait, 0.25) AS q1, quantile_cont(wait, 0.75) AS q3
FROM (
    SELECT e.district_id, e.tumor_id,
           CAST(min(x.start_date - b.diagnosis_date) FILTER (
               WHERE x.start_date - b.diagnosis_date BETWEEN b.bcs_day AND 365) - any_value(b.bcs_day) AS DOUBLE) AS wait
    FROM exclusions_full AS e
    JOIN bcs_full AS b ON b.tumor_id = e.tumor_id
    LEFT JOIN radiation AS x ON x.tumor_id = e.tumor_id
    WHERE e.district_id IN (SELECT district_id FROM trimmed_districts)
    GROUP BY e.district_id, e.tumor_id
) AS waits
GROUP BY district_id
