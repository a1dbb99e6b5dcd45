-- Share of each age group that has started radiotherapy, or died before, by day after surgery.
WITH followed AS (
    SELECT c.age_group, date_diff('day', b.diagnosis_date + b.bcs_day, DATE '2023-12-31') AS study_end,
           date_diff('day', b.diagnosis_date + b.bcs_day, v.death_date) AS death,
           (SELECT min(date_diff('day', b.diagnosis_date + b.bcs_day, r.start_date)) FROM radiation r
            WHERE r.tumor_id = b.tumor_id AND r.start_date >= b.diagnosis_date + b.bcs_day) AS start
    FROM bcs_full b JOIN tumor_recodes c USING (tumor_id) LEFT JOIN vital_status v USING (patient_id)
),
ends AS (
    SELECT age_group, least(start, death, study_end) AS day,
           CASE WHEN start = least(start, death, study_end) THEN 's' WHEN death = least(start, death, study_end) THEN 'd' ELSE 'c' END AS reason
    FROM followed
),
days AS (
    SELECT age_group, day, count(*) FILTER (reason = 's') AS started, count(*) FILTER (reason = 'd') AS died,
           count(*) FILTER (reason = 'c') AS censored
    FROM ends WHERE day >= 0 GROUP BY age_group, day
),
risk AS (
    SELECT *, CAST(sum(started + died + censored) OVER (PARTITION BY age_group ORDER BY day DESC) AS BIGINT) AS at_risk FROM days
),
free AS (
    SELECT *, coalesce(product(1 - (started + died) / at_risk) OVER (
        PARTITION BY age_group ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS s
    FROM risk
)
SELECT age_group, CAST(day AS INTEGER) AS day, at_risk, started, died, censored,
       sum(s * started / at_risk) OVER w AS started_share, sum(s * died / at_risk) OVER w AS died_share
FROM free WHERE day <= 365 WINDOW w AS (PARTITION BY age_group ORDER BY day)
